SELECT service, hour(pickup_ts)::INTEGER AS hour, count(*) AS trips, quantile_cont(seconds, 0.5) AS p50_seconds,
       quantile_cont(seconds, 0.9) AS p90_seconds, quantile_cont(seconds, 0.99) AS p99_seconds
FROM kept
WHERE seconds > 0
GROUP BY 1, 2
