SELECT pulocationid, isodow(pickup_ts)::INTEGER AS weekday, hour(pickup_ts)::INTEGER AS hour, count(*) AS trips,
       avg(passenger_count) AS mean_passengers, count(*) / sum(count(*)) OVER (PARTITION BY pulocationid) AS share_of_zone
FROM kept
WHERE pulocationid IS NOT NULL
GROUP BY 1, 2, 3
