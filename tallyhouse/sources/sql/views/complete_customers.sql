-- The production customers of the complete snapshots.
SELECT * EXCLUDE (mode_name, file_name)
FROM export_customers SEMI JOIN v_complete USING (folder_name)
WHERE mode_name = 'livemode'
