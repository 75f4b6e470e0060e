WITH pairs AS (
    SELECT c.id, charge_month, currency, amount, product_id,
           count(*) OVER (PARTITION BY c.id) AS parts,
           row_number() OVER (PARTITION BY c.id ORDER BY l.id) AS place,
           (amount % parts + parts) % parts AS left_over
    FROM v_paid c
    LEFT JOIN invoice_line_items l ON l.invoice_id = c.invoice_id
    LEFT JOIN prices p ON p.id = l.price_id
)
SELECT charge_month AS revenue_month, currency, product_id, name AS product_name,
       sum((amount - left_over) // parts + (place <= left_over)::INT)::BIGINT AS revenue,
       count(DISTINCT pairs.id) AS charge_count
FROM pairs LEFT JOIN products d ON d.id = pairs.product_id
GROUP BY ALL
