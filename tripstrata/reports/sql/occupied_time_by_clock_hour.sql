WITH pieces AS (
    SELECT *, epoch(least(dropoff_ts, hour_start + INTERVAL 1 HOUR) - greatest(pickup_ts, hour_start)) AS overlap
    FROM (
        SELECT *, unnest(range(date_trunc('hour', pickup_ts), dropoff_ts, INTERVAL 1 HOUR)) AS hour_start
        FROM kept
        WHERE seconds > 0 AND seconds <= 24 * 3600
    )
)
SELECT service, hour_start, count(*) AS trips, sum(overlap) AS occupied_seconds,
       sum(total_amount * overlap / seconds) AS earned_amount
FROM pieces
GROUP BY ALL
