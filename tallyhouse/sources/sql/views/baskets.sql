-- The distinct known products of each invoice.
SELECT DISTINCT invoice_id, product_id
FROM invoice_line_items l JOIN prices p ON p.id = l.price_id
WHERE invoice_id IS NOT NULL AND product_id IS NOT NULL
