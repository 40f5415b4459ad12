-- Orders of two or more products that at least one customer in 500 took in successive months.
WITH RECURSIVE src AS (SELECT *, CASE WHEN regexp_full_match(rpt_prd_end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(rpt_prd_end_dt AS DATE) END AS d FROM account_snapshots),
taken AS (
    SELECT uen, prod_cd, date_trunc('month', min(d)) AS m
    FROM src WHERE d IS NOT NULL AND uen IS NOT NULL GROUP BY uen, prod_cd
),
followed AS (
    SELECT uen, m, prod_cd AS path, NULL::VARCHAR AS start, 1 AS n_products FROM taken
    UNION ALL
    SELECT f.uen, t.m, f.path || ' > ' || t.prod_cd, f.path, f.n_products + 1
    FROM followed f JOIN taken t ON t.uen = f.uen AND t.m > f.m
),
counts AS (SELECT path, start, n_products, count(*) AS n FROM followed GROUP BY ALL),
everyone AS (SELECT count(DISTINCT uen) AS n FROM taken)
SELECT c.path, c.n_products, c.n AS n_customers, c.n / everyone.n AS share, c.n / s.n AS next_share
FROM counts c JOIN counts s ON s.path = c.start CROSS JOIN everyone
WHERE c.n_products > 1 AND 500 * c.n >= everyone.n
