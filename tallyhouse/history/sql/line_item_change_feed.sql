WITH lines AS (
    SELECT * FROM v_accepted SEMI JOIN v_complete USING (folder_name) WHERE table_name = 'invoice_line_items'
),
steps AS (
    SELECT folder_name, lag(folder_name) OVER (ORDER BY folder_name) AS previous_folder
    FROM (SELECT DISTINCT folder_name FROM lines)
    QUALIFY previous_folder IS NOT NULL
),
earlier AS (SELECT s.*, id, invoice_id, price_id FROM steps s JOIN lines l ON l.folder_name = s.previous_folder),
later AS (SELECT s.*, id, invoice_id, price_id FROM steps s JOIN lines l ON l.folder_name = s.folder_name)
SELECT folder_name, id, previous_folder,
       CASE WHEN o.id IS NULL THEN 'insert' WHEN n.id IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       o.invoice_id AS old_invoice_id, n.invoice_id AS new_invoice_id,
       o.price_id AS old_price_id, n.price_id AS new_price_id
FROM earlier o FULL JOIN later n USING (folder_name, previous_folder, id)
WHERE o.id IS NULL OR n.id IS NULL OR o.invoice_id IS DISTINCT FROM n.invoice_id
   OR o.price_id IS DISTINCT FROM n.price_id
