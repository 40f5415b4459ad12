-- Each customer's rows in the 365 days ending at its latest strict period date.
WITH src AS (SELECT *, CASE WHEN regexp_full_match(rpt_prd_end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(rpt_prd_end_dt AS DATE) END AS d FROM account_snapshots),
rows AS (SELECT * FROM src WHERE d IS NOT NULL),
lat AS (SELECT uen, max(d) AS l FROM rows GROUP BY uen)
SELECT r.acct_id, r.uen, r.d AS rpt_prd_end_dt, r.load_ts, CAST(r.balance AS DOUBLE) AS balance, lat.l AS last_rpt_prd_end_dt
FROM rows r JOIN lat ON r.uen IS NOT DISTINCT FROM lat.uen AND r.d > lat.l - 365 AND r.d <= lat.l
