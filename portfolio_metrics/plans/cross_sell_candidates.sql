-- Up to three products that each customer lacks, by the share of its products' holders who have them.
WITH src AS (SELECT *, CASE WHEN regexp_full_match(rpt_prd_end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(rpt_prd_end_dt AS DATE) END AS d FROM account_snapshots),
held AS (SELECT DISTINCT uen, prod_cd FROM src WHERE d BETWEEN DATE '2024-12-01' AND DATE '2024-12-31' AND uen IS NOT NULL),
n_both AS (SELECT x.prod_cd AS a, y.prod_cd AS b, count(*) AS n FROM held x JOIN held y USING (uen) GROUP BY ALL),
shares AS (SELECT p.a, p.b, p.n / q.n AS share FROM n_both p JOIN n_both q ON q.a = p.a AND q.b = p.a),
best AS (
    SELECT h.uen, s.b AS prod_cd, max(s.share) AS score, first(s.a ORDER BY s.share DESC, s.a) AS based_on
    FROM held h JOIN shares s ON s.a = h.prod_cd
    WHERE NOT EXISTS (SELECT 1 FROM held o WHERE o.uen = h.uen AND o.prod_cd = s.b)
    GROUP BY h.uen, s.b
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY uen ORDER BY score DESC, prod_cd) AS r FROM best)
SELECT uen, CAST(r AS INTEGER) AS rank, prod_cd, score, based_on FROM ranked WHERE r <= 3
