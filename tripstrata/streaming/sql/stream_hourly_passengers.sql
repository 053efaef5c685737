SELECT date_trunc('hour', pickup_ts) AS hour_start, count(*) AS trips, avg(passenger_count) AS mean_passengers
FROM kept
GROUP BY 1
