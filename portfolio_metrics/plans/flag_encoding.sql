-- Y/N indicator codes as 1/0 per snapshot row.
SELECT acct_id, load_ts, CAST(CASE upper(trim(rlvr_ind, ' ')) WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END AS INTEGER) AS rollover_flag, CAST(CASE upper(trim(amortizing_ind, ' ')) WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END AS INTEGER) AS amortizing_flag,
       CAST(CASE upper(trim(rvlvr_ind, ' ')) WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END AS INTEGER) AS revolving_flag
FROM account_snapshots
