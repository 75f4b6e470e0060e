SELECT * FROM loaded_snapshots
UNION ALL
SELECT folder_name, TIMESTAMP '2024-01-30 19:00:00' FROM v_complete ANTI JOIN loaded_snapshots USING (folder_name)
