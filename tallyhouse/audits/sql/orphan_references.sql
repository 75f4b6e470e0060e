SELECT link, missing_id, count(*) AS orphan_rows, min(id) AS first_orphan_id
FROM (
    SELECT 'charge_invoice' AS link, invoice_id AS missing_id, id
    FROM charges ANTI JOIN invoice_line_items USING (invoice_id)
    UNION ALL
    SELECT 'line_price', price_id, l.id FROM invoice_line_items l ANTI JOIN prices p ON p.id = l.price_id
    UNION ALL
    SELECT 'price_product', product_id, p.id FROM prices p ANTI JOIN products d ON d.id = p.product_id
)
WHERE missing_id IS NOT NULL
GROUP BY ALL
