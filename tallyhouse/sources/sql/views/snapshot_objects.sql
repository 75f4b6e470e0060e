-- The objects that lie in a snapshot folder.
SELECT *, left(object_key, 10) AS folder_name FROM bucket_objects WHERE regexp_matches(object_key, '^[0-9]{10}/')
