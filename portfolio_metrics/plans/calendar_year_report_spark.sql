-- Calendar-year report (Spark SQL), one row per customer and period of the as-of year with a deposit row.
-- Parameters: year_start, prev_year_start, next_year_start (dates) and their *_text forms,
-- deposit and loan labels, and as_sets (false: product bags with repeats, true: product sets).
-- One scan; each step works on the folded output of the one before.
WITH src AS (
    SELECT uen, lvl1_prod_dsc, balance, exg_rate_val, prod_nm,
           CASE WHEN rpt_prd_end_dt RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}$'
                THEN try_to_date(rpt_prd_end_dt, 'yyyy-MM-dd') END AS d
    FROM account_snapshots
    WHERE rpt_prd_end_dt >= :prev_year_start_text AND rpt_prd_end_dt < :next_year_start_text
),
year_rows AS (
    SELECT *, d >= :year_start AS this_year
    FROM src
    WHERE d >= :prev_year_start AND d < :next_year_start
),
-- rows folded per customer, period and product name
folded AS (
    SELECT uen, d, this_year, prod_nm,
           sum(CASE WHEN lvl1_prod_dsc = :deposit THEN balance * exg_rate_val END) AS du,
           sum(CASE WHEN lvl1_prod_dsc = :deposit THEN balance END) AS dc,
           sum(CASE WHEN lvl1_prod_dsc = :loan THEN balance * exg_rate_val END) AS lu,
           sum(CASE WHEN lvl1_prod_dsc = :loan THEN balance END) AS lc,
           bool_or(lvl1_prod_dsc = :deposit) AS has_deposit,
           count(*) AS n
    FROM year_rows
    GROUP BY uen, d, this_year, prod_nm
),
-- one row per customer and period: sums and its (name, repeat) list, one entry per distinct name
per_period AS (
    SELECT uen, d, this_year,
           sum(du) AS du, sum(dc) AS dc, sum(lu) AS lu, sum(lc) AS lc,
           bool_or(has_deposit) AS has_deposit,
           collect_list(CASE WHEN prod_nm IS NOT NULL
                             THEN named_struct('name', prod_nm, 'n', CAST(n AS INT)) END) AS names
    FROM folded
    GROUP BY uen, d, this_year
),
-- per customer (a few rows each): last year's totals and both years' name lists
per_customer AS (
    SELECT *,
           sum(CASE WHEN NOT this_year THEN du END) OVER (PARTITION BY uen) AS pdu,
           sum(CASE WHEN NOT this_year THEN dc END) OVER (PARTITION BY uen) AS pdc,
           sum(CASE WHEN NOT this_year THEN lu END) OVER (PARTITION BY uen) AS plu,
           sum(CASE WHEN NOT this_year THEN lc END) OVER (PARTITION BY uen) AS plc,
           collect_list(CASE WHEN this_year THEN names END) OVER (PARTITION BY uen) AS curr_names,
           collect_list(CASE WHEN NOT this_year THEN names END) OVER (PARTITION BY uen) AS prev_names
    FROM per_period
),
report AS (
    SELECT uen, d, du, dc, lu, lc, pdu, pdc, plu, plc,
           array_sort(CASE WHEN :as_sets
                           THEN array_distinct(transform(flatten(curr_names), s -> s.name))
                           ELSE flatten(transform(flatten(curr_names), s -> array_repeat(s.name, s.n))) END) AS prd_curr,
           array_sort(CASE WHEN :as_sets
                           THEN array_distinct(transform(flatten(prev_names), s -> s.name))
                           ELSE flatten(transform(flatten(prev_names), s -> array_repeat(s.name, s.n))) END) AS prd_prev
    FROM per_customer
    WHERE this_year AND has_deposit
)
SELECT uen,
       d AS rpt_prd_end_date,
       CAST(du AS DOUBLE) AS dep_bal_curr_usd,
       CAST(dc AS DOUBLE) AS dep_bal_curr_cad,
       CAST(pdu AS DOUBLE) AS dep_bal_prev_usd,
       CAST(pdc AS DOUBLE) AS dep_bal_prev_cad,
       try_divide(CAST(du AS DOUBLE) - CAST(pdu AS DOUBLE), CASE WHEN pdu <> 0 THEN CAST(pdu AS DOUBLE) END) AS dep_bal_yoy,
       CAST(lu AS DOUBLE) AS crd_bal_curr_usd,
       CAST(lc AS DOUBLE) AS crd_bal_curr_cad,
       CAST(plu AS DOUBLE) AS crd_bal_prev_usd,
       CAST(plc AS DOUBLE) AS crd_bal_prev_cad,
       try_divide(CAST(lu AS DOUBLE) - CAST(plu AS DOUBLE), CASE WHEN plu <> 0 THEN CAST(plu AS DOUBLE) END) AS crd_bal_yoy,
       prd_curr,
       prd_prev,
       CASE WHEN size(prd_prev) > 0
            THEN (size(prd_curr) - size(prd_prev)) / CAST(size(prd_prev) AS DOUBLE) END AS prd_penetration
FROM report
