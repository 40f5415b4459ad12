-- Snapshot rows with catalogue entries matched on the four levels, lower-cased and space-trimmed, NULL = NULL.
SELECT s.acct_id, s.load_ts, s.rpt_prd_end_dt, s.lvl1_prod_dsc, s.lvl2_prod_dsc, s.lvl3_prod_dsc, s.lvl4_prod_dsc,
       c.catalogue_id, c.prod_cd AS cat_prod_cd, c.status
FROM account_snapshots s
LEFT JOIN product_catalog c
  ON trim(lower(s.lvl1_prod_dsc), ' ') IS NOT DISTINCT FROM trim(lower(c.lvl1_prod_dsc), ' ')
 AND trim(lower(s.lvl2_prod_dsc), ' ') IS NOT DISTINCT FROM trim(lower(c.lvl2_prod_dsc), ' ')
 AND trim(lower(s.lvl3_prod_dsc), ' ') IS NOT DISTINCT FROM trim(lower(c.lvl3_prod_dsc), ' ')
 AND trim(lower(s.lvl4_prod_dsc), ' ') IS NOT DISTINCT FROM trim(lower(c.lvl4_prod_dsc), ' ')
