-- One row per customer of the greatest complete snapshot.
SELECT * FROM v_agreed_customers SEMI JOIN v_newest USING (folder_name)
