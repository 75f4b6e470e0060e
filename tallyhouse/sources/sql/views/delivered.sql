-- The production rows of the four synced exports in one, with the columns of the stored tables.
SELECT folder_name, table_name, id, status, invoice_id, created, currency, amount, price_id, product_id, name
FROM (
    SELECT 'charges' AS table_name, * FROM export_charges
    UNION ALL BY NAME SELECT 'invoice_line_items' AS table_name, * FROM export_invoice_line_items
    UNION ALL BY NAME SELECT 'prices' AS table_name, * FROM export_prices
    UNION ALL BY NAME SELECT 'products' AS table_name, * FROM export_products
)
WHERE mode_name = 'livemode'
