SELECT service, month_start, vendor_id AS vendorid, pickup_ts AS pickup_datetime, dropoff_ts AS dropoff_datetime,
       store_and_fwd_flag, ratecodeid, pulocationid, dolocationid, passenger_count, trip_distance, fare_amount,
       extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount, payment_type,
       trip_type, congestion_surcharge, airport_fee
FROM trips
