-- Term-loan feature balances against the latest-loaded snapshot balance of the same account and date.
WITH f AS (
    SELECT acct_id, CASE WHEN regexp_full_match(rpt_prd_end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(rpt_prd_end_dt AS DATE) END AS d, max(balance_new_1) AS feature_balance
    FROM term_loan_features GROUP BY 1, 2
),
s AS (
    SELECT acct_id, CASE WHEN regexp_full_match(rpt_prd_end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(rpt_prd_end_dt AS DATE) END AS d, first(balance ORDER BY load_ts DESC) AS snapshot_balance
    FROM account_snapshots GROUP BY 1, 2
)
SELECT f.acct_id, f.d AS rpt_prd_end_dt, CAST(f.feature_balance AS DOUBLE) AS feature_balance,
       CAST(s.snapshot_balance AS DOUBLE) AS snapshot_balance,
       CAST(s.snapshot_balance - f.feature_balance AS DOUBLE) AS diff
FROM f LEFT JOIN s ON f.acct_id = s.acct_id AND f.d = s.d
WHERE f.d IS NOT NULL
