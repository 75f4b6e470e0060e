SELECT created::DATE AS charge_date, currency,
       count(*) FILTER (NOT loaded) AS charges_before,
       count(*) FILTER (loaded) AS charges_after,
       coalesce(sum(amount) FILTER (NOT loaded), 0)::BIGINT AS revenue_before,
       coalesce(sum(amount) FILTER (loaded), 0)::BIGINT AS revenue_after
FROM (SELECT *, false AS loaded FROM v_stored UNION ALL SELECT *, true FROM v_upserted)
WHERE status = 'succeeded' AND amount IS NOT NULL AND created IS NOT NULL
GROUP BY ALL
HAVING charges_before <> charges_after OR revenue_before <> revenue_after
