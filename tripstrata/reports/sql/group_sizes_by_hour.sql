SELECT isodow(pickup_ts) >= 6 AS weekend, hour(pickup_ts)::INTEGER AS hour, count(*) AS trips,
       avg((passenger_count <= 1)::INTEGER) AS share_one,
       avg((passenger_count > 1 AND passenger_count <= 2)::INTEGER) AS share_two,
       avg((passenger_count > 2 AND passenger_count <= 4)::INTEGER) AS share_three_four,
       avg((passenger_count > 4)::INTEGER) AS share_more
FROM kept
GROUP BY 1, 2
