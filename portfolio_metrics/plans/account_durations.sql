-- Account term and days to maturity per snapshot row.
SELECT acct_id, load_ts, CASE WHEN regexp_full_match(rpt_prd_end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(rpt_prd_end_dt AS DATE) END AS rpt_prd_end_dt,
       CAST(date_diff('day', ac_open_dt, ac_maturity_dt) AS INTEGER) AS term_days,
       CAST(date_diff('day', CASE WHEN regexp_full_match(rpt_prd_end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(rpt_prd_end_dt AS DATE) END, ac_maturity_dt) AS INTEGER) AS days_to_maturity
FROM account_snapshots
