-- Each distinct snapshot row once, with its strict period date.
SELECT DISTINCT *, CASE WHEN regexp_full_match(rpt_prd_end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(rpt_prd_end_dt AS DATE) END AS period FROM account_snapshots
