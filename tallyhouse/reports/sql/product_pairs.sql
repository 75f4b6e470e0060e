WITH counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS invoices FROM v_baskets)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS invoices_both,
       a.invoices AS invoices_a, b.invoices AS invoices_b,
       count(*) * (SELECT count(DISTINCT invoice_id) FROM v_baskets) / (a.invoices * b.invoices) AS lift
FROM counted a JOIN counted b ON a.invoice_id = b.invoice_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.invoices, b.invoices
HAVING count(*) >= 3
