WITH earlier AS (SELECT *, coalesce(strftime(created, '%Y-%m'), 'unknown') AS created_month FROM charges),
later AS (
    SELECT id, status, invoice_id, created, currency, amount,
           coalesce(strftime(created, '%Y-%m'), 'unknown') AS created_month
    FROM v_upserted
    WHERE table_name = 'charges'
),
differing AS ((FROM earlier EXCEPT FROM later) UNION ALL (FROM later EXCEPT FROM earlier)),
moved AS (SELECT * FROM earlier ANTI JOIN later USING (id, created_month))
SELECT m AS created_month,
       (SELECT count(*) FROM earlier WHERE created_month = m) AS rows_before,
       (SELECT count(*) FROM later WHERE created_month = m) AS rows_after,
       (SELECT count(*) FROM moved WHERE created_month = m) AS rows_moved_out,
       (SELECT coalesce(sum(amount), 0)::BIGINT FROM later WHERE created_month = m) AS amount_after,
       m IN (SELECT created_month FROM differing) AS rewritten
FROM (SELECT created_month AS m FROM earlier UNION SELECT created_month FROM later)
