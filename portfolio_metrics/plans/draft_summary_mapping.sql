-- The draft customer summary per roll-up row.
WITH t AS (
    SELECT *,
           CASE WHEN currency = 'USD' THEN deposit_balance ELSE deposit_balance * conversion_rate_to_usd END AS du,
           CASE WHEN currency = 'CAD' THEN deposit_balance ELSE deposit_balance / nullif(conversion_rate_to_cad, 0) END AS dc,
           CASE WHEN currency = 'USD' THEN credit_balance ELSE credit_balance * conversion_rate_to_usd END AS cu,
           CASE WHEN currency = 'CAD' THEN credit_balance ELSE credit_balance / nullif(conversion_rate_to_cad, 0) END AS cc,
           CAST(len(list_filter(string_split(coalesce(current_products, ''), ','), lambda x: x <> '')) AS INTEGER) AS prod_cnt
    FROM customer_rollup
)
SELECT uen, rpt_prd_end_dt,
       du AS dep_bal_curr_usd, dc AS dep_bal_curr_cad,
       prev_deposit_balance_usd AS dep_bal_prev_usd, prev_deposit_balance_cad AS dep_bal_prev_cad,
       (du - prev_deposit_balance_usd) / nullif(prev_deposit_balance_usd, 0) * 100 AS dep_bal_yoy_change_usd,
       (dc - prev_deposit_balance_cad) / nullif(prev_deposit_balance_cad, 0) * 100 AS dep_bal_yoy_change_cad,
       cu AS crd_bal_curr_usd, cc AS crd_bal_curr_cad,
       prev_credit_balance_usd AS crd_bal_prev_usd, prev_credit_balance_cad AS crd_bal_prev_cad,
       (cu - prev_credit_balance_usd) / nullif(prev_credit_balance_usd, 0) * 100 AS crd_bal_yoy_change_usd,
       (cc - prev_credit_balance_cad) / nullif(prev_credit_balance_cad, 0) * 100 AS crd_bal_yoy_change_cad,
       incoming_txn_usd AS inc_txn_vol_curr_usd, incoming_txn_cad AS inc_txn_vol_curr_cad,
       prev_incoming_txn_usd AS inc_txn_vol_prev_usd, prev_incoming_txn_cad AS inc_txn_vol_prev_cad,
       (incoming_txn_usd - prev_incoming_txn_usd) / nullif(prev_incoming_txn_usd, 0) * 100 AS inc_txn_vol_yoy_change_usd,
       (incoming_txn_cad - prev_incoming_txn_cad) / nullif(prev_incoming_txn_cad, 0) * 100 AS inc_txn_vol_yoy_change_cad,
       prod_cnt,
       CAST(prod_cnt AS DOUBLE) / nullif(CAST(total_possible_products AS DOUBLE), 0) AS prod_pen
FROM t
