WITH routes AS (
    SELECT service, pulocationid, dolocationid, count(*) AS route_trips,
           list(total_amount ORDER BY total_amount)[(count(*) + 1) // 2] AS median_amount
    FROM kept
    GROUP BY 1, 2, 3
)
SELECT service, pulocationid, dolocationid, pickup_ts, total_amount, median_amount, route_trips
FROM kept
JOIN routes USING (service, pulocationid, dolocationid)
WHERE route_trips >= 5 AND total_amount > 2 * median_amount
