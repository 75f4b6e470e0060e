SELECT id, status, invoice_id, created, currency, amount FROM v_upserted WHERE table_name = 'charges'
