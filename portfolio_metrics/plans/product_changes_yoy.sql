-- Products added and dropped per customer between December 2023 and December 2024.
WITH src AS (SELECT *, CASE WHEN regexp_full_match(rpt_prd_end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(rpt_prd_end_dt AS DATE) END AS d FROM account_snapshots),
rows AS (SELECT *, d >= DATE '2024-12-01' AS is_curr FROM src
         WHERE (d >= DATE '2024-12-01' AND d < DATE '2025-01-01') OR (d >= DATE '2023-12-01' AND d < DATE '2024-01-01')),
sets AS (
    SELECT uen,
           coalesce(list_distinct(list(prod_nm) FILTER (WHERE is_curr AND prod_nm IS NOT NULL)), []) AS c,
           coalesce(list_distinct(list(prod_nm) FILTER (WHERE NOT is_curr AND prod_nm IS NOT NULL)), []) AS p
    FROM rows GROUP BY uen
)
SELECT uen,
       list_sort(list_filter(c, lambda x: NOT list_contains(p, x))) AS added,
       list_sort(list_filter(p, lambda x: NOT list_contains(c, x))) AS dropped,
       CAST(len(list_filter(c, lambda x: list_contains(p, x))) AS INTEGER) AS n_kept
FROM sets
