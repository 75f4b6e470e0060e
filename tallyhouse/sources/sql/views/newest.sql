-- The greatest complete snapshot, if any.
SELECT * FROM v_complete ORDER BY folder_name DESC LIMIT 1
