-- Latest strict period date and number of distinct periods per customer.
WITH src AS (SELECT *, CASE WHEN regexp_full_match(rpt_prd_end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(rpt_prd_end_dt AS DATE) END AS d FROM account_snapshots)
SELECT uen, max(d) AS last_rpt_prd_end_dt, CAST(count(DISTINCT d) AS BIGINT) AS n_periods
FROM src
GROUP BY uen
