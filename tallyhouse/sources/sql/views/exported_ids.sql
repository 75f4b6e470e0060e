-- The id and place of every row of all five exports.
SELECT 'charges' AS table_name, id, folder_name, mode_name, file_name FROM export_charges
UNION ALL SELECT 'invoice_line_items', id, folder_name, mode_name, file_name FROM export_invoice_line_items
UNION ALL SELECT 'prices', id, folder_name, mode_name, file_name FROM export_prices
UNION ALL SELECT 'products', id, folder_name, mode_name, file_name FROM export_products
UNION ALL SELECT 'customers', id, folder_name, mode_name, file_name FROM export_customers
