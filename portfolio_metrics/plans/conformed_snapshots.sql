-- One repaired row per account and month that its period's text means, from the latest load.
WITH texts AS (SELECT *, trim(rpt_prd_end_dt) AS t FROM account_snapshots),
src AS (
    SELECT *, nullif(trim(uen), '') AS u, lower(nullif(trim(lvl1_prod_dsc), '')) AS k, upper(nullif(trim(ccy), '')) AS c,
           date_trunc('month', CASE
               WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') THEN try_strptime(split_part(t, ' ', 1), '%Y-%m-%d')
               WHEN regexp_full_match(t, '[0-9]{8}') THEN try_strptime(t, '%Y%m%d')
               WHEN regexp_full_match(t, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(t, '%d/%m/%Y')
               WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-?') THEN try_strptime(t[1:7] || '-01', '%Y-%m-%d')
           END)::DATE AS m
    FROM texts
),
known AS (
    SELECT acct_id, first(u ORDER BY load_ts DESC) FILTER (u IS NOT NULL) AS u, first(k ORDER BY load_ts DESC) FILTER (k IS NOT NULL) AS k,
           first(c ORDER BY load_ts DESC) FILTER (c IS NOT NULL) AS c
    FROM src GROUP BY acct_id
),
latest AS (SELECT * FROM src WHERE m IS NOT NULL QUALIFY row_number() OVER (PARTITION BY acct_id, m ORDER BY load_ts DESC) = 1),
repaired AS (
    SELECT l.*, coalesce(l.u, n.u) AS new_u, coalesce(l.k, n.k) AS new_k, coalesce(l.c, n.c) AS new_c
    FROM latest l JOIN known n USING (acct_id)
)
SELECT acct_id, last_day(m) AS rpt_prd_end_dt, new_u AS uen, prod_cd, new_k AS category, new_c AS ccy,
       CAST(balance AS DOUBLE) AS balance, load_ts,
       rpt_prd_end_dt IS DISTINCT FROM strftime(last_day(m), '%Y-%m-%d') OR uen IS DISTINCT FROM new_u
           OR lvl1_prod_dsc IS DISTINCT FROM new_k OR ccy IS DISTINCT FROM new_c AS is_repaired
FROM repaired
