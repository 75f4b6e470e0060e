-- The greatest snapshot name in the ledger, or empty text.
SELECT coalesce(max(folder_name), '') AS folder_name
FROM loaded_snapshots
WHERE regexp_full_match(folder_name, '[0-9]{10}')
