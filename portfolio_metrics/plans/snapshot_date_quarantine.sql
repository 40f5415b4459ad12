-- Snapshot rows that fail validation, with the first failing check.
WITH t AS (
    SELECT acct_id, load_ts, rpt_prd_end_dt,
           CASE WHEN rpt_prd_end_dt IS NULL THEN 'missing_period'
                WHEN (CASE WHEN regexp_full_match(rpt_prd_end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(rpt_prd_end_dt AS DATE) END) IS NULL THEN 'bad_period'
                WHEN uen IS NULL THEN 'missing_uen' END AS reason
    FROM account_snapshots
)
SELECT * FROM t WHERE reason IS NOT NULL
