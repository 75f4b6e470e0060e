SELECT id, invoice_id, price_id
FROM export_invoice_line_items SEMI JOIN v_newest USING (folder_name)
WHERE mode_name = 'livemode'
