-- The four tables after the greatest complete snapshot was loaded.
SELECT * FROM v_newest_accepted
UNION ALL
SELECT * FROM v_stored ANTI JOIN v_newest_accepted USING (table_name, id)
