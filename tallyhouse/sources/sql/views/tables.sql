-- The four warehouse tables with their sizes.
SELECT table_name, (SELECT count(*) FROM v_stored s WHERE s.table_name = t.table_name) AS stored_rows
FROM (VALUES ('charges'), ('invoice_line_items'), ('prices'), ('products')) t(table_name)
