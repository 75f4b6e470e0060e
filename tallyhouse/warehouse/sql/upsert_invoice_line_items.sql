SELECT id, invoice_id, price_id FROM v_upserted WHERE table_name = 'invoice_line_items'
