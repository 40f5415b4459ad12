-- Money in, money out and fees per customer and month, with the deposits at the month's end.
WITH acts AS (
    SELECT primary_key AS id, upper(trim(col1)) AS kind, numerical_value AS v,
           last_day(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END) AS d
    FROM activity_metrics WHERE primary_key IS NOT NULL
),
flows AS (
    SELECT id, d, coalesce(sum(v) FILTER (kind IN ('WIRE_IN', 'EFT_IN', 'CHEQUE_DEP', 'CASH_DEP')), 0) AS money_in,
           coalesce(sum(v) FILTER (kind IN ('WIRE_OUT', 'EFT_OUT')), 0) AS money_out, coalesce(sum(v) FILTER (kind = 'FEE'), 0) AS fees
    FROM acts WHERE d IS NOT NULL GROUP BY id, d
),
src AS (SELECT *, CASE WHEN regexp_full_match(rpt_prd_end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(rpt_prd_end_dt AS DATE) END AS d FROM account_snapshots),
current AS (SELECT * FROM src WHERE d IS NOT NULL QUALIFY row_number() OVER (PARTITION BY acct_id, d ORDER BY load_ts DESC) = 1),
deposits AS (
    SELECT apms_cstmr_id AS id, d, CAST(sum(balance) AS DOUBLE) AS dep FROM current WHERE lvl1_prod_dsc = 'deposits' GROUP BY 1, 2
),
borrowers AS (SELECT apms_cstmr_id AS id, first(trim(uen) ORDER BY load_ts DESC, trim(uen)) AS uen FROM src WHERE uen IS NOT NULL GROUP BY 1)
SELECT f.id AS apms_cstmr_id, f.d AS rpt_prd_end_dt, b.uen, money_in, money_out, fees, money_in - money_out - fees AS net_flow, dep AS dep_bal_cad
FROM flows f LEFT JOIN deposits p ON p.id = f.id AND p.d = f.d LEFT JOIN borrowers b ON b.id = f.id
