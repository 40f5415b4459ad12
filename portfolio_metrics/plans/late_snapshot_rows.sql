-- Snapshot rows loaded more than 31 days (UTC calendar) after their strict period date.
WITH t AS (
    SELECT acct_id, uen, CASE WHEN regexp_full_match(rpt_prd_end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(rpt_prd_end_dt AS DATE) END AS d, load_ts,
           CAST(date_diff('day', CASE WHEN regexp_full_match(rpt_prd_end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(rpt_prd_end_dt AS DATE) END, CAST(timezone('UTC', load_ts) AS DATE)) AS INTEGER) AS days_late
    FROM account_snapshots
)
SELECT acct_id, uen, d AS rpt_prd_end_dt, load_ts, days_late FROM t WHERE d IS NOT NULL AND days_late > 31
