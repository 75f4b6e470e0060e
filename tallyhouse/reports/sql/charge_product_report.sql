SELECT c.id AS charge_id, l.id AS line_id, status, c.invoice_id, created, currency, amount,
       count(l.id) OVER (PARTITION BY c.id) AS line_count, price_id, product_id, name AS product_name
FROM charges c
LEFT JOIN invoice_line_items l ON l.invoice_id = c.invoice_id
LEFT JOIN prices p ON p.id = l.price_id
LEFT JOIN products d ON d.id = p.product_id
