WITH timed AS (
    SELECT * EXCLUDE (batch_timestamp) REPLACE (
               strftime(created, '%Y-%m-%d %H:%M:%S.%f') AS created,
               strftime(discount_start, '%Y-%m-%d %H:%M:%S.%f') AS discount_start,
               strftime(discount_end, '%Y-%m-%d %H:%M:%S.%f') AS discount_end)
    FROM v_agreed_customers
)
SELECT id, folder_name, column_name, lag(new_value) OVER by_folder AS old_value, new_value
FROM (SELECT COLUMNS(*)::VARCHAR FROM timed)
UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (COLUMNS(* EXCLUDE (id, folder_name))))
WINDOW by_folder AS (PARTITION BY id, column_name ORDER BY folder_name)
QUALIFY row_number() OVER by_folder > 1 AND old_value IS DISTINCT FROM new_value
