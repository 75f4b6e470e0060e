SELECT id, name FROM export_products SEMI JOIN v_newest USING (folder_name) WHERE mode_name = 'livemode'
