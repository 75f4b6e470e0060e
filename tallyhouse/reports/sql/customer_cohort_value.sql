WITH cohorts AS (
    SELECT id AS customer_id, date_trunc('month', min(created))::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM v_complete_customers SEMI JOIN v_newest USING (folder_name)
    WHERE id IS NOT NULL
    GROUP BY id
),
monthly AS (
    SELECT cohort_month, currency, date_diff('month', cohort_month, paid_month)::INT AS months_since, cohort_size,
           count(DISTINCT customer_id) AS paying_customers, sum(amount)::BIGINT AS revenue
    FROM v_payments JOIN cohorts USING (customer_id)
    WHERE paid_month >= cohort_month
    GROUP BY ALL
)
SELECT *, sum(revenue) OVER (PARTITION BY cohort_month, currency ORDER BY months_since) / cohort_size
              AS value_per_customer
FROM monthly
