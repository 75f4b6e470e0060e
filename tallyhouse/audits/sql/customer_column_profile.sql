WITH cells AS (
    SELECT folder_name, column_name, cell.text, cell.is_text, count(*) AS frequency
    FROM (
        SELECT folder_name,
               {'text': COLUMNS(* EXCLUDE (folder_name))::VARCHAR,
                'is_text': typeof(COLUMNS(* EXCLUDE (folder_name))) = 'VARCHAR'}
        FROM v_complete_customers
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (folder_name))))
    GROUP BY ALL
)
SELECT folder_name, column_name,
       sum(frequency)::BIGINT AS row_count,
       coalesce(sum(frequency) FILTER (text IS NULL), 0)::BIGINT AS null_count,
       count(text) AS distinct_count,
       coalesce(max(frequency) FILTER (text IS NOT NULL), 0) AS top_count,
       CASE WHEN is_text THEN coalesce(sum(frequency) FILTER (replace(text, ' ', '') = ''), 0)::BIGINT END
           AS blank_count,
       CASE WHEN is_text THEN max(length(text))::INT END AS max_length
FROM cells
GROUP BY folder_name, column_name, is_text
