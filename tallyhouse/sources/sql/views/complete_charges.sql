-- The production charges of the complete snapshots.
SELECT * FROM export_charges SEMI JOIN v_complete USING (folder_name) WHERE mode_name = 'livemode'
