WITH paid AS (
    SELECT invoice_id, date_trunc('month', min(created))::DATE AS sales_month
    FROM charges
    WHERE status = 'succeeded' AND created IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT sales_month, product_id, count(*) AS paid_invoices,
           (row_number() OVER (PARTITION BY sales_month ORDER BY count(*) DESC, product_id))::INT AS sales_rank
    FROM paid JOIN v_baskets USING (invoice_id)
    GROUP BY sales_month, product_id
)
SELECT r.sales_month, r.sales_rank, r.product_id, name AS product_name, r.paid_invoices, e.sales_rank AS previous_rank
FROM ranked r
LEFT JOIN ranked e ON e.product_id = r.product_id AND e.sales_month + INTERVAL 1 MONTH = r.sales_month
LEFT JOIN products d ON d.id = r.product_id
WHERE r.sales_rank <= 10
