-- Share of each product's accounts still open at each age in months, as of 2025-03-31.
WITH src AS (SELECT *, CASE WHEN regexp_full_match(rpt_prd_end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(rpt_prd_end_dt AS DATE) END AS d FROM account_snapshots),
accounts AS (
    SELECT first(prod_cd ORDER BY load_ts DESC) AS prod_cd, min(d) AS f, max(d) AS l, least(min(d), min(ac_open_dt)) AS o
    FROM src WHERE d <= DATE '2025-03-31' GROUP BY acct_id
),
ages AS (
    SELECT prod_cd, date_diff('month', o, f) AS entered, date_diff('month', o, l) AS gone, l < DATE '2025-03-01' AS closed
    FROM accounts
),
seen AS (SELECT prod_cd, unnest(generate_series(entered, gone)) AS age, gone, closed FROM ages),
counts AS (
    SELECT prod_cd, age, count(*) AS n_at_risk, count(*) FILTER (closed AND age = gone) AS n_closed FROM seen GROUP BY ALL
)
SELECT prod_cd, CAST(age AS INTEGER) AS age_months, n_at_risk, n_closed,
       product(1 - n_closed / n_at_risk) OVER (PARTITION BY prod_cd ORDER BY age) AS share_open
FROM counts
