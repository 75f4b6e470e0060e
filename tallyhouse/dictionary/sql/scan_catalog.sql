SELECT table_name,
       coalesce(len("columns"), 0)::INT AS column_count,
       coalesce(array_to_string([concat_ws(' ', c.name, c.type) FOR c IN "columns"], ', '), '') AS column_list,
       coalesce(array_to_string([concat_ws(' ', c.name, c.type) FOR c IN partition_keys], ', '), '')
           AS partition_key_list
FROM catalog_tables
WHERE database_name = 'billing_live'
