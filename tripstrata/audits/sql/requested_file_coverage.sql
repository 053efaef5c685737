WITH asked AS (
    SELECT service, strftime(month_start, '%Y-%m') AS file_month, count(DISTINCT request_id) AS requests
    FROM (SELECT request_id, month_start, unnest(services) AS service FROM requested)
    WHERE service IN ('green', 'yellow')
    GROUP BY ALL
),
delivered AS (SELECT service, file_month, count(*) AS row_count FROM trips GROUP BY ALL),
redelivered AS (
    SELECT 'yellow' AS service, file_month, count(DISTINCT delivered_at) AS files FROM yellow_updates GROUP BY ALL
    UNION ALL
    SELECT 'green', file_month, count(DISTINCT delivered_at) FROM green_updates GROUP BY ALL
)
SELECT service, file_month AS month, requests, coalesce(row_count, 0) AS first_rows, coalesce(files, 0) AS later_files,
       CASE WHEN row_count > 0 THEN 'delivered' WHEN files > 0 THEN 'late' ELSE 'missing' END AS status
FROM asked
LEFT JOIN delivered USING (service, file_month)
LEFT JOIN redelivered USING (service, file_month)
