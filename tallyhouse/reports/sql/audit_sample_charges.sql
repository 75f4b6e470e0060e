SELECT id, charge_month, currency, amount,
       (row_number() OVER (PARTITION BY charge_month, currency ORDER BY sha256('audit:' || id)))::INT AS draw_no,
       count(*) OVER (PARTITION BY charge_month, currency) AS stratum_rows,
       stratum_rows / least(stratum_rows, 25) AS weight
FROM v_paid
QUALIFY draw_no <= 25
