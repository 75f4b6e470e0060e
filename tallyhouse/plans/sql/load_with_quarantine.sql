WITH versions AS (SELECT *, count(*) AS copies FROM v_delivered SEMI JOIN v_pending USING (folder_name) GROUP BY ALL),
ids AS (
    SELECT folder_name, table_name, id, sum(copies) AS copies, id IS NOT NULL AND count(*) = 1 AS good
    FROM versions
    GROUP BY folder_name, table_name, id
),
added AS (SELECT * FROM ids ANTI JOIN v_stored USING (table_name, id) WHERE good)
SELECT f.folder_name, t.table_name,
       coalesce(sum(copies), 0)::BIGINT AS rows_read,
       count(*) FILTER (good) AS rows_loaded,
       coalesce(sum(copies - 1) FILTER (good), 0)::BIGINT AS repeats_dropped,
       coalesce(sum(copies) FILTER (id IS NULL), 0)::BIGINT AS null_id_rows,
       coalesce(sum(copies) FILTER (id IS NOT NULL AND NOT good), 0)::BIGINT AS conflict_rows,
       stored_rows + (
           SELECT count(DISTINCT a.id) FROM added a WHERE a.table_name = t.table_name AND a.folder_name <= f.folder_name
       ) AS rows_after
FROM v_pending f JOIN v_tables t ON true
LEFT JOIN ids ON ids.folder_name = f.folder_name AND ids.table_name = t.table_name
GROUP BY f.folder_name, t.table_name, stored_rows
