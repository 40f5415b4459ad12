-- Snapshot rows with catalogue entries matched on one joined key of the cleaned levels.
SELECT s.acct_id, s.load_ts, s.rpt_prd_end_dt, s.lvl1_prod_dsc, s.lvl2_prod_dsc, s.lvl3_prod_dsc, s.lvl4_prod_dsc,
       c.catalogue_id, c.prod_cd AS cat_prod_cd, c.status
FROM account_snapshots s
LEFT JOIN product_catalog c ON concat_ws('|', coalesce(trim(lower(s.lvl1_prod_dsc), ' '), 'default_value'), coalesce(trim(lower(s.lvl2_prod_dsc), ' '), 'default_value'), coalesce(trim(lower(s.lvl3_prod_dsc), ' '), 'default_value'), coalesce(trim(lower(s.lvl4_prod_dsc), ' '), 'default_value')) = concat_ws('|', coalesce(trim(lower(c.lvl1_prod_dsc), ' '), 'default_value'), coalesce(trim(lower(c.lvl2_prod_dsc), ' '), 'default_value'), coalesce(trim(lower(c.lvl3_prod_dsc), ' '), 'default_value'), coalesce(trim(lower(c.lvl4_prod_dsc), ' '), 'default_value'))
