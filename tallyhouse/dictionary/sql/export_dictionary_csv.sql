SELECT * EXCLUDE (ordinal) FROM v_dictionary
