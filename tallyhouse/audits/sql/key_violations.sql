WITH versions AS (
    SELECT 'charges' AS table_name, folder_name, mode_name, file_name, id,
           dense_rank() OVER (ORDER BY status, invoice_id, created, currency, amount) AS version
    FROM export_charges
    UNION ALL
    SELECT 'invoice_line_items', folder_name, mode_name, file_name, id,
           dense_rank() OVER (ORDER BY invoice_id, price_id)
    FROM export_invoice_line_items
    UNION ALL
    SELECT 'prices', folder_name, mode_name, file_name, id, dense_rank() OVER (ORDER BY product_id) FROM export_prices
    UNION ALL
    SELECT 'products', folder_name, mode_name, file_name, id, dense_rank() OVER (ORDER BY name) FROM export_products
    UNION ALL
    SELECT 'customers', folder_name, mode_name, unnest(files), id, row_number() OVER ()
    FROM (SELECT * EXCLUDE (file_name), list(file_name) AS files FROM export_customers GROUP BY ALL)
)
SELECT table_name, folder_name, id, count(*) AS occurrences, count(DISTINCT file_name) AS file_count,
       count(DISTINCT version) AS versions
FROM versions
WHERE mode_name = 'livemode'
GROUP BY table_name, folder_name, id
HAVING id IS NULL OR count(*) > 1
