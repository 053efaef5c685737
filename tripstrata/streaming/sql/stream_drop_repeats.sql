SELECT DISTINCT service, vendor_id, pickup_ts, dropoff_ts, pulocationid, dolocationid, passenger_count, total_amount
FROM kept
