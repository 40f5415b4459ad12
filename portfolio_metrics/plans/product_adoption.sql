-- Product names per customer and reporting date, duplicates kept, sorted and joined.
WITH src AS (SELECT *, CASE WHEN regexp_full_match(rpt_prd_end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(rpt_prd_end_dt AS DATE) END AS d FROM account_snapshots)
SELECT uen, d AS rpt_prd_end_date,
       coalesce(string_agg(prod_nm, ', ' ORDER BY prod_nm) FILTER (WHERE prod_nm IS NOT NULL), '') AS product_list
FROM src
GROUP BY uen, d
