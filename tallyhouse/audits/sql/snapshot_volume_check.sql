WITH compared AS (
    SELECT folder_name, table_name, row_count,
           (SELECT arg_max(e.row_count, e.folder_name) FROM v_batch_sizes e
            WHERE e.table_name = b.table_name AND e.folder_name < b.folder_name AND e.row_count > 0) AS baseline_rows
    FROM v_batch_sizes b
)
SELECT *, row_count / baseline_rows AS change_ratio,
       CASE WHEN row_count = 0 THEN 'missing'
            WHEN baseline_rows IS NULL THEN 'first'
            WHEN row_count < baseline_rows * 0.95 THEN 'shrunk'
            WHEN row_count > baseline_rows * 1.05 THEN 'swollen'
            ELSE 'ok' END AS verdict
FROM compared
