SELECT hour(pickup_ts) AS hour, round(avg(passenger_count)::DECIMAL(28, 10), 2)::DOUBLE AS mean_passengers,
       count(*) AS trips
FROM kept
WHERE pickup_month = '2023-05'
GROUP BY 1
ORDER BY 1
