WITH timed AS (
    SELECT *, try_strptime(folder_name, '%Y%m%d%H') AS snapshot_time
    FROM loaded_snapshots
    WHERE regexp_full_match(folder_name, '[0-9]{10}') AND folder_name >= '0001' AND right(folder_name, 2) < '24'
),
chained AS (
    SELECT *, lag(snapshot_time) OVER (ORDER BY folder_name) AS previous FROM timed WHERE snapshot_time IS NOT NULL
)
SELECT folder_name, snapshot_time,
       floor((epoch_us(loaded_at) - epoch_us(snapshot_time)) * 0.000001)::BIGINT AS lag_seconds,
       date_diff('hour', previous, snapshot_time) AS gap_hours,
       (hour(previous) % 6 + gap_hours - 1) // 6 AS missed_exports
FROM chained
