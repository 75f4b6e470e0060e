WITH RECURSIVE size AS (SELECT count(DISTINCT invoice_id) AS baskets FROM v_baskets),
held AS (
    SELECT invoice_id, []::VARCHAR[] AS items FROM v_baskets GROUP BY invoice_id
    UNION ALL
    SELECT invoice_id, list_append(items, product_id)
    FROM held JOIN v_baskets USING (invoice_id)
    WHERE len(items) = 0 OR product_id > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, product_id) >= (SELECT greatest(10, baskets * 0.002) FROM size)
)
SELECT array_to_string(items, ',') AS bundle, len(items)::INT AS bundle_size, count(*) AS invoice_count,
       count(*) / (SELECT baskets FROM size) AS support
FROM held
WHERE len(items) >= 2
GROUP BY items
