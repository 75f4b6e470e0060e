SELECT * FROM v_complete
