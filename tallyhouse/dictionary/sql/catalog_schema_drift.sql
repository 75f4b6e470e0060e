WITH declared AS (
    SELECT DISTINCT replace(table_name, 'export_', '') AS entity, column_name,
           replace(lower(data_type), 'varchar', 'string') AS declared_type
    FROM information_schema.columns
    WHERE ordinal_position <= 46
      AND table_name IN ('charges', 'invoice_line_items', 'prices', 'products', 'export_customers')
),
entity_tables AS (
    SELECT table_name, entity
    FROM catalog_tables JOIN (SELECT DISTINCT entity FROM declared)
        ON table_name = entity OR ends_with(table_name, '_' || entity)
    WHERE database_name = 'billing_live'
),
found AS (
    SELECT table_name, entity, lower_name AS column_name, lower_type AS catalog_type, ordinal
    FROM v_columns JOIN entity_tables USING (table_name)
    WHERE database_name = 'billing_live' AND lower_name IS NOT NULL
    QUALIFY ordinal = min(ordinal) OVER (PARTITION BY table_name, lower_name)
)
SELECT table_name, column_name, entity,
       CASE WHEN ordinal IS NULL THEN 'missing' WHEN declared_type IS NULL THEN 'extra' ELSE 'retyped' END AS finding,
       declared_type, catalog_type
FROM (SELECT * FROM entity_tables JOIN declared USING (entity))
FULL JOIN found USING (table_name, entity, column_name)
WHERE NOT coalesce(declared_type = catalog_type, false)
