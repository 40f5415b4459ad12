-- Every distinct load of each account and strict period date, with the next load time of the same pair.
WITH loads AS (
    SELECT DISTINCT acct_id, CASE WHEN regexp_full_match(rpt_prd_end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(rpt_prd_end_dt AS DATE) END AS d, load_ts, balance
    FROM account_snapshots
    WHERE (CASE WHEN regexp_full_match(rpt_prd_end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(rpt_prd_end_dt AS DATE) END) IS NOT NULL
)
SELECT acct_id, d AS rpt_prd_end_dt, load_ts AS valid_from,
       lead(load_ts) OVER (PARTITION BY acct_id, d ORDER BY load_ts) AS valid_to,
       CAST(balance AS DOUBLE) AS balance
FROM loads
