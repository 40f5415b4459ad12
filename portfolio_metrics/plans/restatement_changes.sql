-- Accounts and periods loaded more than once, with first and last loaded balances.
WITH src AS (SELECT acct_id, CASE WHEN regexp_full_match(rpt_prd_end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(rpt_prd_end_dt AS DATE) END AS d, load_ts, balance FROM account_snapshots),
agg AS (
    SELECT acct_id, d, count(DISTINCT load_ts) AS n_loads, min(load_ts) AS first_load_ts, max(load_ts) AS last_load_ts,
           first(balance ORDER BY load_ts) AS first_balance, first(balance ORDER BY load_ts DESC) AS last_balance
    FROM src WHERE d IS NOT NULL GROUP BY acct_id, d
)
SELECT acct_id, d AS rpt_prd_end_dt, CAST(n_loads AS BIGINT) AS n_loads, first_load_ts, last_load_ts,
       CAST(first_balance AS DOUBLE) AS first_balance, CAST(last_balance AS DOUBLE) AS last_balance
FROM agg WHERE n_loads >= 2
