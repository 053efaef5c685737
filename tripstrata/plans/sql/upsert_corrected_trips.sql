SELECT file_month, vendor_id, pickup_ts, dropoff_ts, pulocationid, dolocationid, passenger_count, total_amount,
       delivered_at
FROM (FROM trips WHERE service = 'yellow' UNION ALL BY NAME FROM later)
QUALIFY delivered_at IS NOT DISTINCT FROM
        max(delivered_at) OVER (PARTITION BY file_month, vendor_id, pickup_ts, dropoff_ts, pulocationid, dolocationid)
