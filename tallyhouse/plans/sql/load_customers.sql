SELECT * EXCLUDE (folder_name)
FROM v_complete_customers
WHERE folder_name IN (SELECT folder_name FROM v_complete_customers GROUP BY ALL HAVING count(*) = count(DISTINCT id))
QUALIFY folder_name = max(folder_name) OVER (PARTITION BY id)
