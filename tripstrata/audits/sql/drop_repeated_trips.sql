SELECT service, first_month AS month_start, vendor_id, pickup_ts, dropoff_ts, pulocationid, dolocationid,
       passenger_count, total_amount, copies
FROM (SELECT * EXCLUDE (file_month, month_start), min(month_start) AS first_month, count(*) AS copies FROM trips GROUP BY ALL)
