SELECT id, status, invoice_id, created, currency, amount
FROM export_charges SEMI JOIN v_newest USING (folder_name)
WHERE mode_name = 'livemode'
