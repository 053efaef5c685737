WITH checked AS (
    SELECT *, coalesce(passenger_count > 0, false) AS has_passengers, coalesce(total_amount > 0, false) AS has_amount,
           pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL AS has_times,
           has_passengers AND has_amount AND has_times AS is_kept
    FROM trips
)
SELECT service, month_start, vendor_id, count(*) AS row_count,
       count(*) FILTER (NOT has_passengers) AS bad_passengers, count(*) FILTER (NOT has_amount) AS bad_amount,
       count(*) FILTER (NOT has_times) AS bad_times, count(*) FILTER (is_kept) AS kept,
       count(*) FILTER (is_kept) / count(*) AS kept_share,
       coalesce(sum(total_amount) FILTER (has_amount AND NOT is_kept), 0) AS lost_amount
FROM checked
GROUP BY ALL
