-- Normalised snapshot level combinations that match no catalogue entry, with row counts.
WITH s AS (
    SELECT trim(lower(lvl1_prod_dsc), ' ') AS lvl1, trim(lower(lvl2_prod_dsc), ' ') AS lvl2,
           trim(lower(lvl3_prod_dsc), ' ') AS lvl3, trim(lower(lvl4_prod_dsc), ' ') AS lvl4
    FROM account_snapshots
),
c AS (
    SELECT trim(lower(lvl1_prod_dsc), ' ') AS lvl1, trim(lower(lvl2_prod_dsc), ' ') AS lvl2,
           trim(lower(lvl3_prod_dsc), ' ') AS lvl3, trim(lower(lvl4_prod_dsc), ' ') AS lvl4
    FROM product_catalog
)
SELECT lvl1, lvl2, lvl3, lvl4, CAST(count(*) AS BIGINT) AS n_rows
FROM s
WHERE NOT EXISTS (
    SELECT 1 FROM c
    WHERE c.lvl1 IS NOT DISTINCT FROM s.lvl1 AND c.lvl2 IS NOT DISTINCT FROM s.lvl2
      AND c.lvl3 IS NOT DISTINCT FROM s.lvl3 AND c.lvl4 IS NOT DISTINCT FROM s.lvl4)
GROUP BY lvl1, lvl2, lvl3, lvl4
