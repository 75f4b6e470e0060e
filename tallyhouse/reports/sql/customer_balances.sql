SELECT coalesce(address_country, shipping_address_country) AS country, currency, count(*) AS customers,
       count(*) FILTER (delinquent) AS delinquent_customers,
       coalesce(sum(balance) FILTER (balance > 0), 0)::BIGINT AS owed,
       coalesce(-sum(balance) FILTER (balance < 0), 0)::BIGINT AS credit,
       coalesce(sum(balance) FILTER (balance > 0 AND delinquent), 0)::BIGINT AS delinquent_owed
FROM v_customers
WHERE deleted IS NOT TRUE
GROUP BY ALL
