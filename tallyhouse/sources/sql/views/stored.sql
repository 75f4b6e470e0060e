-- The four warehouse tables in one.
SELECT 'charges' AS table_name, * FROM charges
UNION ALL BY NAME SELECT 'invoice_line_items' AS table_name, * FROM invoice_line_items
UNION ALL BY NAME SELECT 'prices' AS table_name, * FROM prices
UNION ALL BY NAME SELECT 'products' AS table_name, * FROM products
