SELECT * FROM v_upserted
