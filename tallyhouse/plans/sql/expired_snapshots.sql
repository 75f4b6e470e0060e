SELECT * FROM v_folders WHERE folder_name NOT LIKE '20240130%'
