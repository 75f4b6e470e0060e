-- The fully known successful charges of the greatest complete snapshot.
SELECT DISTINCT id, customer_id, created, currency, amount, date_trunc('month', created)::DATE AS paid_month
FROM v_complete_charges SEMI JOIN v_newest USING (folder_name)
WHERE status = 'succeeded' AND id IS NOT NULL AND customer_id IS NOT NULL AND created IS NOT NULL
  AND currency IS NOT NULL AND amount IS NOT NULL
