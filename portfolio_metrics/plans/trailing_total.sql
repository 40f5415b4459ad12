-- Activity rows with the key's total of WIRE_IN values dated on or after 2024-01-01.
WITH src AS (
    SELECT row_id, primary_key,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END AS date,
           col1, numerical_value
    FROM activity_metrics
),
totals AS (
    SELECT primary_key, sum(numerical_value) AS total
    FROM src WHERE col1 = 'WIRE_IN' AND date >= DATE '2024-01-01' AND primary_key IS NOT NULL
    GROUP BY primary_key
)
SELECT s.row_id, s.primary_key, s.date, s.col1, s.numerical_value, t.total AS total_sum_last_12_months
FROM src s LEFT JOIN totals t ON s.primary_key = t.primary_key
