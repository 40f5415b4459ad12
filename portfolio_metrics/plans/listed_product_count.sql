-- Products listed per roll-up row and their share of the catalogue size.
WITH t AS (
    SELECT uen, rpt_prd_end_dt, current_products, total_possible_products,
           CAST(len(list_filter(string_split(coalesce(current_products, ''), ','), lambda x: x <> '')) AS INTEGER) AS prod_cnt
    FROM customer_rollup
)
SELECT uen, rpt_prd_end_dt, current_products, prod_cnt,
       CAST(prod_cnt AS DOUBLE) / nullif(CAST(total_possible_products AS DOUBLE), 0) AS prod_pen
FROM t
