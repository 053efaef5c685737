SELECT service, pickup_month, published_mean, without_repeats, without_implausible, with_unknown_passengers
FROM (
    SELECT service, strftime(pickup_ts, '%Y-%m') AS pickup_month, avg(total_amount) AS with_unknown_passengers
    FROM trips
    WHERE total_amount > 0 AND pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN (
    SELECT service, pickup_month, avg(total_amount) AS published_mean,
           avg(total_amount) FILTER (seconds > 0 AND seconds <= 21600
                                     AND trip_distance > 0 AND trip_distance - seconds / 36 <= 1e-6) AS without_implausible
    FROM kept
    GROUP BY ALL
) USING (service, pickup_month)
LEFT JOIN (
    SELECT service, pickup_month, avg(total_amount) AS without_repeats
    FROM (SELECT DISTINCT * EXCLUDE (file_month, month_start) FROM kept)
    GROUP BY ALL
) USING (service, pickup_month)
