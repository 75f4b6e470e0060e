WITH uses AS (
    SELECT *, count(lower_type) OVER (PARTITION BY lower_name, lower_type) AS type_uses
    FROM v_columns
    WHERE database_name = 'billing_live' AND lower_name IS NOT NULL
),
judged AS (
    SELECT *, first_value(lower_type) OVER (PARTITION BY lower_name ORDER BY type_uses DESC, lower_type) AS usual_type
    FROM uses
)
SELECT lower_name AS column_name, count(*) AS use_count, count(DISTINCT table_name) AS table_count,
       count(DISTINCT lower_type) AS type_count, usual_type,
       count(*) FILTER (lower_type <> usual_type) AS deviating_uses,
       count(*) FILTER (regexp_matches(comment, '[^ \t\r\n]')) AS documented_uses
FROM judged
GROUP BY ALL
