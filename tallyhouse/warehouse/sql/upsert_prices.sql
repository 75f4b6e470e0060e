SELECT id, product_id FROM v_upserted WHERE table_name = 'prices'
