WITH dated AS (SELECT currency, created::DATE AS charge_date, id FROM charges WHERE currency IS NOT NULL),
days AS (
    SELECT currency, unnest(generate_series(min(charge_date), max(charge_date), INTERVAL 1 DAY))::DATE AS charge_date
    FROM dated
    GROUP BY currency
),
daily AS (
    SELECT currency, charge_date, count(id) AS charge_count
    FROM days LEFT JOIN dated USING (currency, charge_date)
    GROUP BY ALL
)
SELECT *, median(charge_count::DOUBLE) OVER earlier AS usual_count, mad(charge_count::DOUBLE) OVER earlier AS spread,
       CASE WHEN charge_count > usual_count THEN 'spike' ELSE 'drop' END AS direction
FROM daily
WINDOW earlier AS (
    PARTITION BY currency, dayofweek(charge_date) ORDER BY charge_date ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER earlier = 8 AND abs(charge_count - usual_count) > 5 * greatest(spread, 1)
