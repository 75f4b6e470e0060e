SELECT * FROM v_newest ANTI JOIN loaded_snapshots USING (folder_name)
