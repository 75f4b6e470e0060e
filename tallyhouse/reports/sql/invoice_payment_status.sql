WITH ordered AS (
    SELECT invoice_id, list(coalesce(status, '') ORDER BY created, id) AS statuses, min(created) AS first_attempt,
           min(created) FILTER (status = 'succeeded') AS paid_at,
           last(amount ORDER BY created, id) AS last_amount, last(currency ORDER BY created, id) AS last_currency
    FROM charges
    WHERE created IS NOT NULL
    GROUP BY ALL
),
sizes AS (SELECT invoice_id, count(*) AS lines FROM invoice_line_items GROUP BY ALL)
SELECT invoice_id, coalesce(lines, 0) AS line_count, coalesce(len(statuses), 0) AS attempts,
       coalesce(len([s FOR s IN statuses[1:coalesce(list_position(statuses, 'succeeded'), -1)] IF s = 'failed']), 0)
           AS failures,
       paid_at,
       CASE WHEN paid_at IS NOT NULL AND failures = 0 THEN 'paid'
            WHEN paid_at IS NOT NULL THEN 'recovered'
            WHEN attempts = 0 THEN 'uncharged'
            WHEN statuses[-1] = 'failed' THEN 'failing'
            ELSE 'open' END AS payment_state,
       (coalesce(paid_at::DATE, DATE '2024-01-30') - first_attempt::DATE)::INT AS days_outstanding,
       CASE WHEN paid_at IS NULL THEN last_amount END AS open_amount,
       CASE WHEN paid_at IS NULL THEN last_currency END AS open_currency
FROM ordered FULL JOIN sizes USING (invoice_id)
WHERE invoice_id IS NOT NULL
