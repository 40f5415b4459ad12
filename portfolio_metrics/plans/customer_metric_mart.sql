-- The customer snapshot as of 2024-12-31 with incoming transaction volume of the same windows.
WITH snap AS (
WITH src AS (
    SELECT uen, lvl1_prod_dsc, balance, exg_rate_val, prod_nm,
           CASE WHEN regexp_full_match(rpt_prd_end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(rpt_prd_end_dt AS DATE) END AS d
    FROM account_snapshots
),
tagged AS (
    SELECT *,
           coalesce(d >= DATE '2024-12-01' AND d < DATE '2025-01-01', false) AS is_curr,
           coalesce(d >= DATE '2023-12-02' AND d < DATE '2024-12-01', false) AS is_prev
    FROM src
),
agg AS (
    SELECT uen,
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
    GROUP BY uen
)
SELECT uen,
       CAST(cdu AS DOUBLE) AS curr_dep_bal_usd,
       CAST(cdc AS DOUBLE) AS curr_dep_bal_cad,
       CAST(clu AS DOUBLE) AS curr_crd_bal_usd,
       CAST(clc AS DOUBLE) AS curr_crd_bal_cad,
       CAST(CASE WHEN cdu + clu > 0 THEN 1 ELSE 0 END AS INTEGER) AS curr_bal_data_availability_indicator,
       CAST(pdu AS DOUBLE) AS prev_dep_bal_usd,
       CAST(pdc AS DOUBLE) AS prev_dep_bal_cad,
       CAST(plu AS DOUBLE) AS prev_crd_bal_usd,
       CAST(plc AS DOUBLE) AS prev_crd_bal_cad,
       CAST(CASE WHEN pdu + plu > 0 THEN 1 ELSE 0 END AS INTEGER) AS rolling_bal_data_availability_indicator,
       prd_curr,
       prd_prev,
       CAST(CASE WHEN len(prd_curr) > 0 THEN 1 ELSE 0 END AS INTEGER) AS product_list_data_availability_indicator,
       CASE WHEN pdu <> 0 THEN (CAST(cdu AS DOUBLE) - CAST(pdu AS DOUBLE)) / CAST(pdu AS DOUBLE) END AS dep_bal_yoy,
       CASE WHEN plu <> 0 THEN (CAST(clu AS DOUBLE) - CAST(plu AS DOUBLE)) / CAST(plu AS DOUBLE) END AS crd_bal_yoy,
       CASE WHEN len(prd_prev) > 0 THEN (len(prd_curr) - len(prd_prev)) / CAST(len(prd_prev) AS DOUBLE) END AS prd_penetration,
       DATE '2024-12-31' AS rpt_prd_end_dt
FROM agg
),
txn AS (
    SELECT uen,
           sum(CASE WHEN d >= DATE '2024-12-01' THEN sum_credit_trans1 * exg_rate_val END) AS cu,
           sum(CASE WHEN d >= DATE '2024-12-01' THEN sum_credit_trans1 END) AS cc,
           sum(CASE WHEN d < DATE '2024-12-01' THEN sum_credit_trans1 * exg_rate_val END) AS pu,
           sum(CASE WHEN d < DATE '2024-12-01' THEN sum_credit_trans1 END) AS pc
    FROM (SELECT *, CASE WHEN regexp_full_match(rpt_prd_end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(rpt_prd_end_dt AS DATE) END AS d FROM incoming_txn_monthly)
    WHERE d >= DATE '2023-12-02' AND d < DATE '2025-01-01'
    GROUP BY uen
)
SELECT snap.*,
       CAST(coalesce(txn.cu, 0) AS DOUBLE) AS inc_trx_curr_usd, CAST(coalesce(txn.cc, 0) AS DOUBLE) AS inc_trx_curr_cad,
       CAST(coalesce(txn.pu, 0) AS DOUBLE) AS inc_trx_prev_usd, CAST(coalesce(txn.pc, 0) AS DOUBLE) AS inc_trx_prev_cad
FROM snap LEFT JOIN txn ON snap.uen IS NOT DISTINCT FROM txn.uen
