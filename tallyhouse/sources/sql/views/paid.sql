-- The stored charges that count as revenue.
SELECT *, created::DATE AS charge_date, date_trunc('month', created)::DATE AS charge_month
FROM charges
WHERE status = 'succeeded' AND amount IS NOT NULL AND created IS NOT NULL
