SELECT * FROM v_dictionary
