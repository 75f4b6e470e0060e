WITH spend AS (
    SELECT customer_id, currency, paid_month AS revenue_month, sum(amount) AS paid
    FROM v_payments
    WHERE amount > 0
    GROUP BY ALL
),
months AS (
    SELECT currency,
           unnest(generate_series(min(revenue_month), max(revenue_month), INTERVAL 1 MONTH))::DATE AS revenue_month
    FROM spend
    GROUP BY currency
),
payers AS (SELECT customer_id, currency, min(revenue_month) AS first_month FROM spend GROUP BY ALL),
grid AS (
    SELECT currency, revenue_month, first_month, coalesce(paid, 0) AS now,
           coalesce(lag(paid) OVER (PARTITION BY customer_id, currency ORDER BY revenue_month), 0) AS was
    FROM payers JOIN months USING (currency) LEFT JOIN spend USING (customer_id, currency, revenue_month)
)
SELECT currency, revenue_month, sum(was)::BIGINT AS opening,
       sum(if(revenue_month = first_month, now, 0))::BIGINT AS new_revenue,
       sum(if(was = 0 AND revenue_month > first_month, now, 0))::BIGINT AS returned_revenue,
       sum(if(was > 0 AND now > was, now - was, 0))::BIGINT AS expansion,
       sum(if(now > 0 AND now < was, was - now, 0))::BIGINT AS contraction,
       sum(if(now = 0, was, 0))::BIGINT AS churned,
       sum(now)::BIGINT AS closing
FROM grid
GROUP BY ALL
