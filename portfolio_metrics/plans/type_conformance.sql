-- Rows, NULLs and unparseable values per checked column of the raw feeds.
SELECT 'account_snapshots' AS table_name, 'rpt_prd_end_dt' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE rpt_prd_end_dt IS NULL) AS BIGINT) AS n_null, CAST(count(*) FILTER (WHERE rpt_prd_end_dt IS NOT NULL AND (CASE WHEN regexp_full_match(rpt_prd_end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(rpt_prd_end_dt AS DATE) END) IS NULL) AS BIGINT) AS n_invalid FROM account_snapshots
UNION ALL
SELECT 'account_snapshots' AS table_name, 'balance' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE balance IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_invalid FROM account_snapshots
UNION ALL
SELECT 'account_snapshots' AS table_name, 'txn_vol' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE txn_vol IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_invalid FROM account_snapshots
UNION ALL
SELECT 'account_snapshots' AS table_name, 'exg_rate_val' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE exg_rate_val IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_invalid FROM account_snapshots
UNION ALL
SELECT 'term_loan_features' AS table_name, 'rpt_prd_end_dt' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE rpt_prd_end_dt IS NULL) AS BIGINT) AS n_null, CAST(count(*) FILTER (WHERE rpt_prd_end_dt IS NOT NULL AND (CASE WHEN regexp_full_match(rpt_prd_end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(rpt_prd_end_dt AS DATE) END) IS NULL) AS BIGINT) AS n_invalid FROM term_loan_features
UNION ALL
SELECT 'term_loan_features' AS table_name, 'balance_new_1' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE balance_new_1 IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_invalid FROM term_loan_features
UNION ALL
SELECT 'incoming_txn_monthly' AS table_name, 'rpt_prd_end_dt' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE rpt_prd_end_dt IS NULL) AS BIGINT) AS n_null, CAST(count(*) FILTER (WHERE rpt_prd_end_dt IS NOT NULL AND (CASE WHEN regexp_full_match(rpt_prd_end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(rpt_prd_end_dt AS DATE) END) IS NULL) AS BIGINT) AS n_invalid FROM incoming_txn_monthly
UNION ALL
SELECT 'incoming_txn_monthly' AS table_name, 'sum_credit_trans1' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE sum_credit_trans1 IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_invalid FROM incoming_txn_monthly
UNION ALL
SELECT 'activity_metrics' AS table_name, 'date' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE date IS NULL) AS BIGINT) AS n_null, CAST(count(*) FILTER (WHERE date IS NOT NULL AND (CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END) IS NULL) AS BIGINT) AS n_invalid FROM activity_metrics
UNION ALL
SELECT 'activity_metrics' AS table_name, 'numerical_value' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE numerical_value IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_invalid FROM activity_metrics
