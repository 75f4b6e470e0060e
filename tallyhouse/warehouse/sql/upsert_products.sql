SELECT id, name FROM v_upserted WHERE table_name = 'products'
