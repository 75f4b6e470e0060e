WITH firsts AS (
    SELECT * FROM v_columns WHERE column_name IS NOT NULL
    QUALIFY ordinal = min(ordinal) OVER (PARTITION BY database_name, table_name, column_name)
),
compared AS (
    SELECT table_name, column_name,
           CASE WHEN table_name NOT IN (SELECT table_name FROM catalog_tables WHERE database_name = 'billing_live')
                    THEN 'table_added'
                WHEN table_name NOT IN (SELECT table_name FROM catalog_tables WHERE database_name = 'billing_test')
                    THEN 'table_dropped'
                WHEN o.ordinal IS NULL THEN 'column_added'
                WHEN n.ordinal IS NULL THEN 'column_dropped'
                WHEN o.column_type IS DISTINCT FROM n.column_type THEN 'type_changed'
                WHEN coalesce(o.comment, '') <> coalesce(n.comment, '') THEN 'comment_changed' END AS change_type,
           o.column_type AS old_type, n.column_type AS new_type
    FROM (FROM firsts WHERE database_name = 'billing_live') o
    FULL JOIN (FROM firsts WHERE database_name = 'billing_test') n USING (table_name, column_name)
)
SELECT * FROM compared WHERE change_type IS NOT NULL
