WITH measured AS (
    UNPIVOT (SELECT service, file_month, total_amount, trip_distance, passenger_count FROM kept)
    ON total_amount, trip_distance, passenger_count INTO NAME measure VALUE value
),
neighbours AS (
    SELECT *, lag(file_month) OVER (PARTITION BY service, measure ORDER BY file_month) AS previous_month
    FROM (SELECT DISTINCT service, measure, file_month FROM measured)
    QUALIFY previous_month IS NOT NULL
),
pooled AS (
    SELECT n.*, m.value, m.file_month = n.file_month AS is_new
    FROM neighbours n
    JOIN measured m ON m.service = n.service AND m.measure = n.measure AND m.file_month IN (n.file_month, n.previous_month)
),
gaps AS (
    SELECT *, abs(sum(is_new::INTEGER) OVER so_far / sum(is_new::INTEGER) OVER pair
                  - sum(1 - is_new::INTEGER) OVER so_far / sum(1 - is_new::INTEGER) OVER pair) AS gap
    FROM pooled
    WINDOW pair AS (PARTITION BY service, measure, file_month),
           so_far AS (PARTITION BY service, measure, file_month ORDER BY value)
)
SELECT service, measure, file_month, previous_month, count(*) FILTER (is_new) AS value_count, max(gap) AS max_gap
FROM gaps
GROUP BY ALL
