WITH ends AS (
    SELECT pulocationid AS location_id, date_trunc('hour', pickup_ts) AS hour_start, true AS is_pickup FROM kept
    UNION ALL
    SELECT dolocationid, date_trunc('hour', dropoff_ts), false FROM kept
),
hourly AS (
    SELECT location_id, hour_start, count(*) FILTER (is_pickup) AS pickups, count(*) FILTER (NOT is_pickup) AS dropoffs
    FROM ends
    WHERE location_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(dropoffs - pickups) OVER (PARTITION BY location_id, hour_start::DATE ORDER BY hour_start)::BIGINT AS day_balance
FROM hourly
