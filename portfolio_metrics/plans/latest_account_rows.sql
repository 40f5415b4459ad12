-- Rows of each account at its latest strict period date.
WITH src AS (SELECT *, CASE WHEN regexp_full_match(rpt_prd_end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(rpt_prd_end_dt AS DATE) END AS d FROM account_snapshots),
rows AS (SELECT * FROM src WHERE d IS NOT NULL),
lat AS (SELECT acct_id, max(d) AS l FROM rows GROUP BY acct_id)
SELECT r.acct_id, r.uen, r.d AS rpt_prd_end_dt, r.load_ts, r.prod_cd, r.ccy, CAST(r.balance AS DOUBLE) AS balance
FROM rows r JOIN lat ON r.acct_id = lat.acct_id AND r.d = lat.l
