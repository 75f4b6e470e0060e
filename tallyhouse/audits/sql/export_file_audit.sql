WITH listed AS (
    SELECT s[1] AS folder_name, s[2] AS mode_name, s[3] AS table_name, s[4] AS file_name, size_bytes,
           len(s) = 4 AND ends_with(object_key, '.parquet') AS is_data
    FROM (SELECT *, string_split(object_key, '/') AS s FROM bucket_objects)
    WHERE len(s) >= 4
),
data_files AS (FROM listed WHERE is_data),
entries AS (
    SELECT *, CASE WHEN is_data THEN 'data' ELSE 'stray' END AS kind FROM listed
    UNION ALL BY NAME SELECT *, 'row' AS kind FROM v_exported_ids
    UNION ALL BY NAME SELECT *, 'rowless' AS kind
        FROM data_files ANTI JOIN v_exported_ids USING (folder_name, mode_name, table_name, file_name)
    UNION ALL BY NAME SELECT DISTINCT * EXCLUDE (id), 'unlisted' AS kind
        FROM v_exported_ids ANTI JOIN data_files USING (folder_name, mode_name, table_name, file_name)
),
known AS (
    SELECT *, table_name IN ('charges', 'invoice_line_items', 'prices', 'products', 'customers') AS has_rows
    FROM entries
)
SELECT folder_name, mode_name, table_name,
       count(*) FILTER (kind = 'data') AS data_files,
       coalesce(sum(size_bytes) FILTER (kind = 'data'), 0)::BIGINT AS data_bytes,
       count(*) FILTER (kind = 'data' AND size_bytes < 1048576) AS small_files,
       count(*) FILTER (kind = 'stray') AS stray_objects,
       CASE WHEN has_rows THEN count(*) FILTER (kind = 'row') END AS row_count,
       CASE WHEN has_rows THEN count(*) FILTER (kind = 'rowless') END AS rowless_files,
       CASE WHEN has_rows THEN count(*) FILTER (kind = 'unlisted') END AS unlisted_files
FROM known
GROUP BY folder_name, mode_name, table_name, has_rows
