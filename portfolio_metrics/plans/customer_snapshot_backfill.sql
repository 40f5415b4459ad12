-- Customer snapshot for every month-end of 2024: each customer of the feed once per as-of month.
WITH months AS (
    SELECT CAST(m AS DATE) AS month_start FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(m)
),
as_of_months AS (
    SELECT month_start,
           CAST(month_start + INTERVAL 1 MONTH AS DATE) AS next_start,
           CAST(month_start + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS as_of,
           CAST(month_start - INTERVAL 365 DAY AS DATE) AS since
    FROM months
),
src AS (SELECT uen, lvl1_prod_dsc, balance, exg_rate_val, prod_nm, CASE WHEN regexp_full_match(rpt_prd_end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(rpt_prd_end_dt AS DATE) END AS d FROM account_snapshots),
keys AS (SELECT DISTINCT uen FROM account_snapshots),
grid AS (SELECT k.uen, a.* FROM keys k CROSS JOIN as_of_months a),
tagged AS (
    SELECT g.uen, g.as_of, s.lvl1_prod_dsc, s.balance, s.exg_rate_val, s.prod_nm,
           s.d >= g.month_start AS is_curr, s.d < g.month_start AS is_prev
    FROM grid g
    LEFT JOIN src s ON s.uen IS NOT DISTINCT FROM g.uen AND s.d >= g.since AND s.d < g.next_start
),
agg AS (
    SELECT uen, as_of,
           coalesce(sum(CASE WHEN is_curr AND lvl1_prod_dsc = 'deposits' THEN balance * exg_rate_val END), 0) AS cdu,
           coalesce(sum(CASE WHEN is_curr AND lvl1_prod_dsc = 'deposits' THEN balance END), 0) AS cdc,
           coalesce(sum(CASE WHEN is_curr AND lvl1_prod_dsc = 'loans' THEN balance * exg_rate_val END), 0) AS clu,
           coalesce(sum(CASE WHEN is_curr AND lvl1_prod_dsc = 'loans' THEN balance END), 0) AS clc,
           coalesce(sum(CASE WHEN is_prev AND lvl1_prod_dsc = 'deposits' THEN balance * exg_rate_val END), 0) AS pdu,
           coalesce(sum(CASE WHEN is_prev AND lvl1_prod_dsc = 'deposits' THEN balance END), 0) AS pdc,
           coalesce(sum(CASE WHEN is_prev AND lvl1_prod_dsc = 'loans' THEN balance * exg_rate_val END), 0) AS plu,
           coalesce(sum(CASE WHEN is_prev AND lvl1_prod_dsc = 'loans' THEN balance END), 0) AS plc,
           coalesce(list_sort(list_distinct(list(prod_nm) FILTER (WHERE is_curr AND prod_nm IS NOT NULL))), []) AS prd_curr,
           coalesce(list_sort(list_distinct(list(prod_nm) FILTER (WHERE is_prev AND prod_nm IS NOT NULL))), []) AS prd_prev
    FROM tagged
    GROUP BY uen, as_of
)
SELECT uen,
       CAST(cdu AS DOUBLE) AS curr_dep_bal_usd, CAST(cdc AS DOUBLE) AS curr_dep_bal_cad,
       CAST(clu AS DOUBLE) AS curr_crd_bal_usd, CAST(clc AS DOUBLE) AS curr_crd_bal_cad,
       CAST(CASE WHEN cdu + clu > 0 THEN 1 ELSE 0 END AS INTEGER) AS curr_bal_data_availability_indicator,
       CAST(pdu AS DOUBLE) AS prev_dep_bal_usd, CAST(pdc AS DOUBLE) AS prev_dep_bal_cad,
       CAST(plu AS DOUBLE) AS prev_crd_bal_usd, CAST(plc AS DOUBLE) AS prev_crd_bal_cad,
       CAST(CASE WHEN pdu + plu > 0 THEN 1 ELSE 0 END AS INTEGER) AS rolling_bal_data_availability_indicator,
       prd_curr, prd_prev,
       CAST(CASE WHEN len(prd_curr) > 0 THEN 1 ELSE 0 END AS INTEGER) AS product_list_data_availability_indicator,
       CASE WHEN pdu <> 0 THEN (CAST(cdu AS DOUBLE) - CAST(pdu AS DOUBLE)) / CAST(pdu AS DOUBLE) END AS dep_bal_yoy,
       CASE WHEN plu <> 0 THEN (CAST(clu AS DOUBLE) - CAST(plu AS DOUBLE)) / CAST(plu AS DOUBLE) END AS crd_bal_yoy,
       CASE WHEN len(prd_prev) > 0 THEN (len(prd_curr) - len(prd_prev)) / CAST(len(prd_prev) AS DOUBLE) END AS prd_penetration,
       as_of AS rpt_prd_end_dt
FROM agg
