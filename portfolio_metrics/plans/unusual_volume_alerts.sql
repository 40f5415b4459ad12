-- Months with an incoming volume more than three standard deviations off the mean of the twelve months before.
WITH src AS (
    SELECT DISTINCT *, CASE WHEN regexp_full_match(rpt_prd_end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(rpt_prd_end_dt AS DATE) END AS d FROM incoming_txn_monthly
),
dated AS (SELECT *, date_trunc('month', d)::DATE AS m FROM src WHERE d IS NOT NULL AND uen IS NOT NULL),
months AS (
    SELECT uen, unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH))::DATE AS m FROM dated GROUP BY uen
),
volumes AS (
    SELECT months.uen, months.m, CAST(coalesce(sum(dated.sum_credit_trans1), 0) AS DOUBLE) AS volume
    FROM months LEFT JOIN dated USING (uen, m) GROUP BY months.uen, months.m
),
prior AS (
    SELECT uen, m, volume, avg(volume) OVER before AS mean_prior, stddev_samp(volume) OVER before AS stddev_prior,
           count(*) OVER before AS n
    FROM volumes WINDOW before AS (PARTITION BY uen ORDER BY m ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
)
SELECT uen, last_day(m) AS rpt_prd_end_dt, volume, mean_prior, stddev_prior,
       (volume - mean_prior) / nullif(stddev_prior, 0) AS deviation
FROM prior WHERE n = 12 AND abs(volume - mean_prior) > 3 * stddev_prior
