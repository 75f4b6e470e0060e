-- The size of each of the five batches of every complete snapshot.
SELECT folder_name, table_name, count(file_name) AS row_count, count(DISTINCT id) AS distinct_ids,
       count(DISTINCT file_name) AS source_files
FROM (
    SELECT folder_name, unnest(['charges', 'invoice_line_items', 'prices', 'products', 'customers']) AS table_name
    FROM v_complete
)
LEFT JOIN (SELECT * FROM v_exported_ids WHERE mode_name = 'livemode') USING (folder_name, table_name)
GROUP BY ALL
