-- Share of each strict period's deposit and loan balances held by its 10 largest customers.
WITH src AS (SELECT *, CASE WHEN regexp_full_match(rpt_prd_end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(rpt_prd_end_dt AS DATE) END AS d FROM account_snapshots),
current_rows AS (
    SELECT * FROM src WHERE d IS NOT NULL QUALIFY row_number() OVER (PARTITION BY acct_id, d ORDER BY load_ts DESC) = 1
),
per_customer AS (
    SELECT d, uen,
           sum(CASE WHEN lvl1_prod_dsc = 'deposits' THEN balance END) AS dep,
           sum(CASE WHEN lvl1_prod_dsc = 'loans' THEN balance END) AS crd
    FROM current_rows GROUP BY d, uen
),
totals AS (SELECT d, sum(dep) AS dep_total, sum(crd) AS crd_total FROM per_customer GROUP BY d),
dep_top AS (
    SELECT d, sum(dep) AS dep_top FROM (
        SELECT d, dep, row_number() OVER (PARTITION BY d ORDER BY dep DESC, uen ASC NULLS FIRST) AS r
        FROM per_customer WHERE dep IS NOT NULL AND uen IS NOT NULL) WHERE r <= 10 GROUP BY d
),
crd_top AS (
    SELECT d, sum(crd) AS crd_top FROM (
        SELECT d, crd, row_number() OVER (PARTITION BY d ORDER BY crd DESC, uen ASC NULLS FIRST) AS r
        FROM per_customer WHERE crd IS NOT NULL AND uen IS NOT NULL) WHERE r <= 10 GROUP BY d
)
SELECT t.d AS rpt_prd_end_dt,
       CAST(t.dep_total AS DOUBLE) AS dep_bal_cad, CAST(a.dep_top AS DOUBLE) AS dep_top_cad,
       CAST(a.dep_top AS DOUBLE) / nullif(CAST(t.dep_total AS DOUBLE), 0) AS dep_top_share,
       CAST(t.crd_total AS DOUBLE) AS crd_bal_cad, CAST(b.crd_top AS DOUBLE) AS crd_top_cad,
       CAST(b.crd_top AS DOUBLE) / nullif(CAST(t.crd_total AS DOUBLE), 0) AS crd_top_share
FROM totals t LEFT JOIN dep_top a ON t.d = a.d LEFT JOIN crd_top b ON t.d = b.d
