WITH batch AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM v_delivered SEMI JOIN v_newest USING (folder_name) WHERE id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY table_name, id) = 1
),
cells AS (
    SELECT b.table_name, s.id IS NOT NULL AS known,
           unnest(['status', 'invoice_id', 'created', 'currency', 'amount', 'price_id', 'product_id', 'name'])
               AS column_name,
           unnest([s.status, s.invoice_id, s.created::VARCHAR, s.currency, s.amount::VARCHAR, s.price_id,
                   s.product_id, s.name]) AS was,
           unnest([b.status, b.invoice_id, b.created::VARCHAR, b.currency, b.amount::VARCHAR, b.price_id,
                   b.product_id, b.name]) AS becomes
    FROM batch b LEFT JOIN v_stored s USING (table_name, id)
)
SELECT table_name, column_name,
       count(*) FILTER (known AND was IS NOT DISTINCT FROM becomes) AS unchanged,
       count(*) FILTER (was <> becomes) AS changed,
       count(*) FILTER (was IS NOT NULL AND becomes IS NULL) AS erased,
       count(*) FILTER (known AND was IS NULL AND becomes IS NOT NULL) AS filled,
       count(*) FILTER (NOT known) AS new_ids
FROM (
    VALUES ('charges', 'status'), ('charges', 'invoice_id'), ('charges', 'created'), ('charges', 'currency'),
           ('charges', 'amount'), ('invoice_line_items', 'invoice_id'), ('invoice_line_items', 'price_id'),
           ('prices', 'product_id'), ('products', 'name')
) declared(table_name, column_name)
LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
