SELECT folder_name, table_name, row_count AS archived_rows, distinct_ids, source_files
FROM v_batch_sizes
WHERE folder_name NOT LIKE '20240130%'
