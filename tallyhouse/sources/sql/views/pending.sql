-- The complete snapshots that are newer than the ledger.
SELECT * FROM v_complete WHERE folder_name > (SELECT folder_name FROM v_newest_recorded)
