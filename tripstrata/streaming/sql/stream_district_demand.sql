SELECT coalesce(district, 'unknown') AS district, window_start, count(*) AS trips, sum(total_amount) AS revenue
FROM (
    SELECT pulocationid, total_amount,
           time_bucket(INTERVAL 15 MINUTE, pickup_ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM kept
)
LEFT JOIN taxi_zones ON location_id = pulocationid
GROUP BY 1, 2
