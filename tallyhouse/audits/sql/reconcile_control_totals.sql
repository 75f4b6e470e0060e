WITH sides AS (
    SELECT id, status, invoice_id, created, currency, amount, true AS is_source
    FROM v_complete_charges SEMI JOIN v_newest USING (folder_name)
    UNION ALL
    SELECT *, false FROM charges
),
twinned AS (
    SELECT *, count(DISTINCT is_source) OVER (PARTITION BY id, status, invoice_id, created, currency, amount) = 2
                  AS has_twin
    FROM sides
)
SELECT created::DATE AS charge_date, currency,
       count(*) FILTER (is_source) AS source_rows,
       count(*) FILTER (NOT is_source) AS stored_rows,
       coalesce(sum(amount) FILTER (is_source), 0)::BIGINT AS source_amount,
       coalesce(sum(amount) FILTER (NOT is_source), 0)::BIGINT AS stored_amount,
       count(*) FILTER (is_source AND NOT has_twin) AS source_only,
       count(*) FILTER (NOT is_source AND NOT has_twin) AS stored_only,
       bool_and(has_twin) AND source_rows = stored_rows AS reconciled
FROM twinned
GROUP BY 1, 2
