WITH counted AS (
    SELECT file_month, delivered_at, count(*) AS copies,
           (vendor_id, pickup_ts, dropoff_ts, passenger_count, trip_distance, ratecodeid, store_and_fwd_flag,
            pulocationid, dolocationid, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
            improvement_surcharge, total_amount, congestion_surcharge, airport_fee) AS record
    FROM (FROM trips WHERE service = 'yellow' UNION ALL BY NAME FROM later)
    GROUP BY ALL
),
deliveries AS (
    SELECT *, lag(delivered_at) OVER (PARTITION BY file_month ORDER BY delivered_at) AS previous_at
    FROM (SELECT DISTINCT file_month, delivered_at FROM later)
),
predecessors AS (
    SELECT d.file_month, d.delivered_at, c.record, c.copies AS old_copies
    FROM deliveries d
    JOIN counted c ON c.file_month = d.file_month AND c.delivered_at IS NOT DISTINCT FROM d.previous_at
)
SELECT file_month, delivered_at, sum(coalesce(old_copies, 0))::BIGINT AS old_rows,
       sum(coalesce(copies, 0))::BIGINT AS new_rows,
       sum(least(coalesce(old_copies, 0), coalesce(copies, 0)))::BIGINT AS unchanged,
       old_rows - unchanged AS removed, new_rows - unchanged AS added
FROM predecessors
FULL JOIN (FROM counted WHERE delivered_at IS NOT NULL) USING (file_month, delivered_at, record)
GROUP BY 1, 2
