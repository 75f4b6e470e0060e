SELECT * FROM v_folders
