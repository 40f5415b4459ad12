-- Every delivered row's fate, counted per date and source system, with the balances.
WITH src AS (SELECT *, CASE WHEN regexp_full_match(rpt_prd_end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(rpt_prd_end_dt AS DATE) END AS d, row_number() OVER (PARTITION BY acct_id, load_ts) AS copy FROM account_snapshots),
fates AS (
    SELECT d, src_stm_cd, balance, CASE
        WHEN copy > 1 THEN 'copy' WHEN d IS NULL THEN 'no_period' WHEN uen IS NULL THEN 'no_customer'
        WHEN load_ts < max(load_ts) FILTER (uen IS NOT NULL) OVER (PARTITION BY acct_id, d) THEN 'superseded' ELSE 'reported' END AS fate
    FROM src
)
SELECT d AS rpt_prd_end_dt, src_stm_cd, fate, count(*) AS n_rows, CAST(coalesce(sum(balance), 0) AS DOUBLE) AS balance
FROM fates GROUP BY ALL
