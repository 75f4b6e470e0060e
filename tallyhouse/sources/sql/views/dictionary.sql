-- The dictionary of the live database.
SELECT table_name, ordinal, coalesce(column_name, '') AS column_name, coalesce(column_type, '') AS column_type,
       coalesce(comment, '') AS comment
FROM v_columns
WHERE database_name = 'billing_live'
