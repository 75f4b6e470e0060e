WITH sightings AS (
    SELECT *, dense_rank() OVER (ORDER BY status, invoice_id, created, currency, amount) AS content
    FROM (SELECT DISTINCT folder_name, id, status, invoice_id, created, currency, amount FROM v_complete_charges)
    WHERE id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY folder_name, id) = 1
),
starts AS (FROM sightings QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY id ORDER BY folder_name))
SELECT id, (row_number() OVER by_folder)::INT AS version_no, status, invoice_id, created, currency, amount,
       folder_name AS valid_from, lead(folder_name) OVER by_folder AS valid_to
FROM starts
WINDOW by_folder AS (PARTITION BY id ORDER BY folder_name)
