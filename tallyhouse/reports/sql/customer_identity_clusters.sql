WITH RECURSIVE people AS (
    SELECT id, translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS email,
           regexp_replace(phone, '[^0-9]', '', 'g') AS phone
    FROM v_complete_customers SEMI JOIN v_newest USING (folder_name)
    WHERE id IS NOT NULL
),
stars AS (
    SELECT id, min(id) OVER (PARTITION BY email) AS other FROM people WHERE contains(email, '@')
    UNION
    SELECT id, min(id) OVER (PARTITION BY phone) FROM people WHERE length(phone) >= 7
),
links AS (SELECT id, other FROM stars UNION SELECT other, id FROM stars),
reached AS (
    SELECT id, id AS origin FROM people
    UNION
    SELECT other, origin FROM reached JOIN links USING (id) WHERE origin < other
)
SELECT id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM reached GROUP BY id
