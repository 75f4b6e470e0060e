-- The delivered rows of batches without a null or repeated id.
SELECT *
FROM v_delivered
SEMI JOIN (
    SELECT folder_name, table_name FROM v_delivered GROUP BY ALL HAVING count(*) = count(DISTINCT id)
) USING (folder_name, table_name)
