SELECT discount_coupon_id AS coupon_id, midnight::DATE AS active_date, count(*) AS active_customers,
       count(*) FILTER (discount_end IS NULL) AS open_ended
FROM v_customers
JOIN generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-01-30', INTERVAL 1 DAY) days(midnight)
    ON discount_start <= midnight AND (discount_end IS NULL OR midnight < discount_end)
WHERE discount_coupon_id IS NOT NULL
GROUP BY ALL
