SELECT id, product_id FROM export_prices SEMI JOIN v_newest USING (folder_name) WHERE mode_name = 'livemode'
