-- Limits and drawn amounts of revolving accounts per customer and period, on each account's latest load.
WITH src AS (
    SELECT *, CASE WHEN regexp_full_match(rpt_prd_end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(rpt_prd_end_dt AS DATE) END AS d
    FROM account_snapshots
),
current_rows AS (
    SELECT uen, d, rvlvr_ind, balance, coalesce(tsys_corp_limit, original_auth_amt) AS credit_limit
    FROM src WHERE d IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY acct_id, d ORDER BY load_ts DESC) = 1
)
SELECT uen, d AS rpt_prd_end_dt, CAST(sum(credit_limit) AS DOUBLE) AS limit_total, CAST(sum(balance) AS DOUBLE) AS drawn_total,
       CAST(sum(balance) AS DOUBLE) / nullif(CAST(sum(credit_limit) AS DOUBLE), 0) AS utilisation,
       count(*) AS n_accounts, count(*) FILTER (WHERE balance > credit_limit) AS n_over_limit
FROM current_rows
WHERE uen IS NOT NULL AND upper(trim(rvlvr_ind)) = 'Y' AND credit_limit IS NOT NULL AND balance IS NOT NULL
GROUP BY uen, d
