-- The loadable batches of the greatest complete snapshot.
SELECT * EXCLUDE (folder_name) FROM v_accepted SEMI JOIN v_newest USING (folder_name)
