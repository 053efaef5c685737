SELECT service, month_start, vendor_id, pickup_ts, dropoff_ts, passenger_count, total_amount,
       concat_ws(',',
           CASE WHEN passenger_count IS NULL THEN 'passengers_missing' END,
           CASE WHEN passenger_count <= 0 THEN 'passengers_not_positive' END,
           CASE WHEN total_amount IS NULL THEN 'amount_missing' END,
           CASE WHEN total_amount <= 0 THEN 'amount_not_positive' END,
           CASE WHEN pickup_ts IS NULL THEN 'pickup_missing' END,
           CASE WHEN dropoff_ts IS NULL THEN 'dropoff_missing' END) AS reasons
FROM trips
WHERE reasons != ''
