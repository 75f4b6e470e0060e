WITH days AS (
    SELECT currency, unnest(generate_series(min(charge_date), max(charge_date), INTERVAL 1 DAY))::DATE AS charge_date
    FROM v_paid
    GROUP BY currency
),
daily AS (
    SELECT d.currency, d.charge_date, coalesce(sum(amount), 0)::BIGINT AS revenue
    FROM days d LEFT JOIN v_paid p ON p.charge_date = d.charge_date AND p.currency IS NOT DISTINCT FROM d.currency
    GROUP BY ALL
)
SELECT *,
       (sum(revenue) OVER (PARTITION BY currency ORDER BY charge_date ROWS 6 PRECEDING))::BIGINT AS revenue_7d,
       (sum(revenue) OVER (PARTITION BY currency, date_trunc('month', charge_date) ORDER BY charge_date))::BIGINT
           AS month_to_date,
       revenue - lag(revenue, 7) OVER (PARTITION BY currency ORDER BY charge_date) AS week_change
FROM daily
