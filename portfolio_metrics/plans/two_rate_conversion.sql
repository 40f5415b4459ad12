-- Roll-up balances converted with each row's two rates.
SELECT uen, rpt_prd_end_dt, currency,
       CASE WHEN currency = 'USD' THEN deposit_balance ELSE deposit_balance * conversion_rate_to_usd END AS dep_bal_curr_usd,
       CASE WHEN currency = 'CAD' THEN deposit_balance ELSE deposit_balance / nullif(conversion_rate_to_cad, 0) END AS dep_bal_curr_cad,
       CASE WHEN currency = 'USD' THEN credit_balance ELSE credit_balance * conversion_rate_to_usd END AS crd_bal_curr_usd,
       CASE WHEN currency = 'CAD' THEN credit_balance ELSE credit_balance / nullif(conversion_rate_to_cad, 0) END AS crd_bal_curr_cad
FROM customer_rollup
