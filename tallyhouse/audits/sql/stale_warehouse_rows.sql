WITH current_rows AS (SELECT table_name, id FROM v_delivered SEMI JOIN v_newest USING (folder_name)),
sightings AS (SELECT table_name, id, folder_name FROM v_delivered SEMI JOIN v_complete USING (folder_name))
SELECT table_name, id, max(folder_name) AS last_seen_folder
FROM (SELECT * FROM v_stored ANTI JOIN current_rows USING (table_name, id))
LEFT JOIN sightings USING (table_name, id)
WHERE table_name IN (SELECT table_name FROM current_rows)
GROUP BY ALL
