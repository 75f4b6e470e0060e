-- Per complete snapshot, the customers whose rows all say the same.
SELECT *
FROM (SELECT DISTINCT * FROM v_complete_customers WHERE id IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY folder_name, id) = 1
