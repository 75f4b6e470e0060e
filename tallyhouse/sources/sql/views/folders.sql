-- Every snapshot folder with its size.
SELECT folder_name, count(*) AS object_count, sum(size_bytes)::BIGINT AS total_bytes
FROM v_snapshot_objects
GROUP BY ALL
