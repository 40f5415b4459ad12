-- Rows, distinct rows (all columns) and re-sent copies per strict period date.
WITH src AS (SELECT *, CASE WHEN regexp_full_match(rpt_prd_end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(rpt_prd_end_dt AS DATE) END AS d FROM account_snapshots),
n AS (SELECT d, count(*) AS n_rows FROM src GROUP BY d),
u AS (SELECT d, count(*) AS n_distinct_rows FROM (SELECT DISTINCT * FROM src) GROUP BY d)
SELECT n.d AS rpt_prd_end_dt, CAST(n.n_rows AS BIGINT) AS n_rows, CAST(u.n_distinct_rows AS BIGINT) AS n_distinct_rows,
       CAST(n.n_rows - u.n_distinct_rows AS BIGINT) AS n_copies
FROM n JOIN u ON n.d IS NOT DISTINCT FROM u.d
