-- The snapshot feed with its period text read as a strict date.
SELECT * REPLACE (CASE WHEN regexp_full_match(rpt_prd_end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(rpt_prd_end_dt AS DATE) END AS rpt_prd_end_dt) FROM account_snapshots
