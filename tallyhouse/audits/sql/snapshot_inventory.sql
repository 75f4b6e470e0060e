SELECT f.*, completed_at, loaded_at,
       CASE WHEN c.folder_name IS NULL THEN 'incomplete'
            WHEN l.folder_name IS NOT NULL THEN 'loaded'
            WHEN f.folder_name IN (SELECT folder_name FROM v_newest) THEN 'next'
            ELSE 'passed_over' END AS state
FROM v_folders f LEFT JOIN v_complete c USING (folder_name) LEFT JOIN loaded_snapshots l USING (folder_name)
