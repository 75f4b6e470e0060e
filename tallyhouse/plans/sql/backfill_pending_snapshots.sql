SELECT *
FROM (
    SELECT *, NULL::VARCHAR AS source_folder FROM v_stored
    UNION ALL
    SELECT * EXCLUDE (folder_name), folder_name FROM v_accepted SEMI JOIN v_pending USING (folder_name)
)
QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY source_folder DESC NULLS LAST) = 1
