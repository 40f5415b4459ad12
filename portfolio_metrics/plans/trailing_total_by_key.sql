-- Per key: total and count of WIRE_IN values dated on or after 2024-01-01.
WITH src AS (
    SELECT primary_key, col1, numerical_value,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END AS d
    FROM activity_metrics
)
SELECT primary_key, sum(numerical_value) AS total_sum_last_12_months, CAST(count(*) AS BIGINT) AS n_rows
FROM src WHERE col1 = 'WIRE_IN' AND d >= DATE '2024-01-01'
GROUP BY primary_key
