-- The snapshots that have their marker.
SELECT folder_name, last_modified AS completed_at
FROM v_snapshot_objects
WHERE object_key = folder_name || '/livemode/coreapi_SUCCESS'
