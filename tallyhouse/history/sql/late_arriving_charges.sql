WITH used AS (
    SELECT DISTINCT folder_name, try_strptime(folder_name, '%Y%m%d%H') AS taken
    FROM v_complete_charges
    WHERE taken IS NOT NULL AND folder_name >= '0001' AND right(folder_name, 2) < '24'
),
firsts AS (
    SELECT id, folder_name AS first_folder, taken, min(created) AS created
    FROM v_complete_charges JOIN used USING (folder_name)
    WHERE id IS NOT NULL
    GROUP BY id, folder_name, taken
    QUALIFY folder_name = min(folder_name) OVER (PARTITION BY id)
)
SELECT id, first_folder, created, count(*) AS missed_snapshots, (f.taken::DATE - created::DATE)::INT AS days_late
FROM firsts f JOIN used u ON u.folder_name < f.first_folder AND u.taken > f.created
GROUP BY ALL
