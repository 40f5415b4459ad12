-- Each account's months without gaps, with the balance last known by then.
WITH src AS (SELECT *, CASE WHEN regexp_full_match(rpt_prd_end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(rpt_prd_end_dt AS DATE) END AS d FROM account_snapshots),
dated AS (SELECT * FROM src WHERE d IS NOT NULL),
months AS (
    SELECT acct_id, unnest(generate_series(date_trunc('month', min(d)), date_trunc('month', max(d)), INTERVAL 1 MONTH))::DATE AS m
    FROM dated GROUP BY acct_id
),
known AS (
    SELECT m.acct_id, m.m, s.uen, s.balance, s.d,
           row_number() OVER (PARTITION BY m.acct_id, m.m ORDER BY s.d DESC, s.load_ts DESC) AS r
    FROM months m LEFT JOIN dated s ON s.acct_id = m.acct_id AND s.balance IS NOT NULL AND s.d <= last_day(m.m)
)
SELECT acct_id, last_day(m) AS rpt_prd_end_dt, uen, CAST(balance AS DOUBLE) AS balance, d AS source_dt,
       coalesce(d < m, false) AS is_filled
FROM known WHERE r = 1
