WITH declared AS (
    SELECT DISTINCT replace(table_name, 'export_', '') AS table_name, ordinal_position::INT AS ordinal, column_name,
           CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                ELSE lower(data_type) END AS column_type,
           ordinal_position = 1 AS is_key
    FROM information_schema.columns
    WHERE ordinal_position <= 46 AND table_name IN
        ('charges', 'invoice_line_items', 'prices', 'products', 'export_customers', 'loaded_snapshots')
)
SELECT * FROM declared
UNION ALL
SELECT * REPLACE ('staging_' || table_name AS table_name) FROM declared WHERE table_name <> 'loaded_snapshots'
