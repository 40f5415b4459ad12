-- Distinct source system, account type, category and currency combinations.
SELECT DISTINCT src_stm_cd, ac_tp_cd, lvl1_prod_dsc, ccy FROM account_snapshots
