SELECT service || '_tripdata_' || file_month || '-01' AS folder, service, month_start,
       count(*) AS row_count, count(passenger_count) AS passenger_values, sum(total_amount) AS amount_sum,
       min(pickup_ts) AS first_pickup, max(pickup_ts) AS last_pickup
FROM trips
WHERE file_month BETWEEN '2023-01' AND '2023-05'
GROUP BY ALL
