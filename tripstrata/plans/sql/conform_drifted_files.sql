SELECT vendor_id AS vendorid, pickup_ts AS tpep_pickup_datetime, dropoff_ts AS tpep_dropoff_datetime,
       passenger_count, trip_distance, ratecodeid, store_and_fwd_flag, pulocationid, dolocationid,
       payment_type::BIGINT AS payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount, congestion_surcharge, airport_fee, service, month_start, delivered_at
FROM later
