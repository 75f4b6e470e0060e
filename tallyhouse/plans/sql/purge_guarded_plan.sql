SELECT *, decision IN ('keep_future', 'keep_needed') AS at_risk
FROM (
    SELECT *,
           CASE WHEN left(folder_name, 8) = '20240130' THEN 'keep_today'
                WHEN left(folder_name, 8) > '20240130' THEN 'keep_future'
                WHEN folder_name >= (SELECT folder_name FROM v_newest_recorded) THEN 'keep_needed'
                ELSE 'delete' END AS decision
    FROM v_folders
)
