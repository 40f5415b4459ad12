-- Incoming credits per customer with a December 2024 row: this month and 2023-12-02 <= d < 2024-12-01.
WITH src AS (SELECT *, CASE WHEN regexp_full_match(rpt_prd_end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(rpt_prd_end_dt AS DATE) END AS d FROM incoming_txn_monthly),
rows AS (SELECT *, d >= DATE '2024-12-01' AS is_curr FROM src WHERE d >= DATE '2023-12-02' AND d < DATE '2025-01-01'),
agg AS (
    SELECT uen, bool_or(is_curr) AS has_curr,
           coalesce(sum(CASE WHEN is_curr THEN sum_credit_trans1 * exg_rate_val END), 0) AS cu,
           coalesce(sum(CASE WHEN is_curr THEN sum_credit_trans1 END), 0) AS cc,
           coalesce(sum(CASE WHEN NOT is_curr THEN sum_credit_trans1 * exg_rate_val END), 0) AS pu,
           coalesce(sum(CASE WHEN NOT is_curr THEN sum_credit_trans1 END), 0) AS pc
    FROM rows GROUP BY uen
)
SELECT uen, CAST(cu AS DOUBLE) AS inc_trx_curr_usd, CAST(cc AS DOUBLE) AS inc_trx_curr_cad,
       CAST(pu AS DOUBLE) AS inc_trx_prev_usd, CAST(pc AS DOUBLE) AS inc_trx_prev_cad
FROM agg WHERE has_curr
