SELECT currency, period_level, period_label, count(*) AS attempts,
       count(*) FILTER (status = 'succeeded') AS succeeded,
       count(*) FILTER (status = 'failed') AS failed,
       coalesce(sum(amount) FILTER (status = 'succeeded'), 0)::BIGINT AS revenue,
       count(DISTINCT invoice_id) FILTER (status = 'succeeded') AS paid_invoices,
       succeeded / nullif(succeeded + failed, 0) AS success_rate
FROM (
    SELECT *, unnest(['month', 'quarter', 'year', 'all']) AS period_level,
           unnest([strftime(created, '%Y-%m'), strftime(created, '%Y-Q') || quarter(created),
                   strftime(created, '%Y'), 'all']) AS period_label
    FROM charges
    WHERE created IS NOT NULL
)
GROUP BY currency, period_level, period_label
