SELECT id AS charge_id, first_value(id) OVER same AS original_charge_id, invoice_id, currency, amount,
       (row_number() OVER same - 1)::INT AS repeat_no,
       (epoch_us(created) - epoch_us(lag(created) OVER same)) // 1000000 AS seconds_since_previous
FROM v_paid
WHERE amount > 0 AND invoice_id IS NOT NULL AND currency IS NOT NULL
WINDOW same AS (PARTITION BY invoice_id, currency, amount ORDER BY created, id)
QUALIFY repeat_no > 0
