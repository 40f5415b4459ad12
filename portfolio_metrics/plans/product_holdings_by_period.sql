-- Distinct level-3 products per customer and strict period date.
WITH src AS (SELECT *, CASE WHEN regexp_full_match(rpt_prd_end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(rpt_prd_end_dt AS DATE) END AS d FROM account_snapshots)
SELECT uen, d AS rpt_prd_end_dt,
       coalesce(list_sort(list_distinct(list(lvl3_prod_dsc) FILTER (WHERE lvl3_prod_dsc IS NOT NULL))), []) AS products,
       CAST(len(coalesce(list_distinct(list(lvl3_prod_dsc) FILTER (WHERE lvl3_prod_dsc IS NOT NULL)), [])) AS INTEGER) AS n_products
FROM src WHERE d IS NOT NULL
GROUP BY uen, d
