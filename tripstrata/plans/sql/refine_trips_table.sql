SELECT vendor_id, passenger_count, total_amount, pickup_ts, dropoff_ts,
       hour(pickup_ts)::INTEGER AS pickup_hour, minute(pickup_ts)::INTEGER AS pickup_minute,
       hour(dropoff_ts)::INTEGER AS dropoff_hour, minute(dropoff_ts)::INTEGER AS dropoff_minute,
       service, month_start
FROM kept
