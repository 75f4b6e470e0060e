-- Every column of every catalog table.
SELECT database_name, table_name, ordinal::INT AS ordinal, c.name AS column_name, c.type AS column_type,
       c.comment AS comment,
       translate(c.name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lower_name,
       translate(c.type, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lower_type
FROM (
    SELECT database_name, table_name, unnest("columns") AS c, generate_subscripts("columns", 1) AS ordinal
    FROM catalog_tables
)
