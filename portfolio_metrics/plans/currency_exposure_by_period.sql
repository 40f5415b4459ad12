-- Native-currency balance totals per strict period date and stored currency code.
WITH src AS (SELECT *, CASE WHEN regexp_full_match(rpt_prd_end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(rpt_prd_end_dt AS DATE) END AS d FROM account_snapshots)
SELECT d AS rpt_prd_end_dt, ccy,
       CAST(sum(balance) AS DOUBLE) AS balance_native,
       CAST(count(DISTINCT acct_id) AS BIGINT) AS n_accounts,
       CAST(count(*) AS BIGINT) AS n_rows
FROM src WHERE d IS NOT NULL
GROUP BY d, ccy
