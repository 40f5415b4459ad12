-- Balance changes from 2023-12-31 to 2024-12-31 per product category and driver, on each account's latest load.
WITH src AS (
    SELECT acct_id, load_ts, balance, lvl1_prod_dsc,
           CASE WHEN regexp_full_match(rpt_prd_end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(rpt_prd_end_dt AS DATE) END AS d
    FROM account_snapshots
),
loaded AS (
    SELECT acct_id, d, coalesce(balance, 0) AS balance, lower(trim(lvl1_prod_dsc)) AS category
    FROM src WHERE d IN (DATE '2023-12-31', DATE '2024-12-31')
    QUALIFY row_number() OVER (PARTITION BY acct_id, d ORDER BY load_ts DESC) = 1
),
p AS (SELECT * FROM loaded WHERE d = DATE '2023-12-31'),
c AS (SELECT * FROM loaded WHERE d = DATE '2024-12-31'),
accounts AS (
    SELECT CASE WHEN c.acct_id IS NOT NULL THEN c.category ELSE p.category END AS category,
           CASE WHEN p.acct_id IS NULL THEN 'opened' WHEN c.acct_id IS NULL THEN 'closed'
                WHEN c.balance > p.balance THEN 'grown' WHEN c.balance < p.balance THEN 'declined' ELSE 'unchanged' END AS driver,
           coalesce(p.balance, 0) AS prev, coalesce(c.balance, 0) AS curr
    FROM p FULL JOIN c ON p.acct_id = c.acct_id
)
SELECT category, driver, count(*) AS n_accounts, CAST(sum(prev) AS DOUBLE) AS balance_prev,
       CAST(sum(curr) AS DOUBLE) AS balance_curr, CAST(sum(curr) - sum(prev) AS DOUBLE) AS balance_change
FROM accounts GROUP BY category, driver
