SELECT hour(pickup_ts)::INTEGER AS hour,
       round(avg(passenger_count)::DECIMAL(28, 10), 2)::DOUBLE AS mean_passengers
FROM kept
GROUP BY 1
