SELECT folder_name FROM loaded_snapshots
