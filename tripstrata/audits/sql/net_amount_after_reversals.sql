WITH numbered AS (
    SELECT service, strftime(pickup_ts, '%Y-%m') AS pickup_month, total_amount, total_amount > 0 AS is_charge,
           (service, vendor_id, pickup_ts, dropoff_ts, pulocationid, dolocationid, abs(total_amount)) AS trip,
           row_number() OVER (PARTITION BY trip, is_charge) AS copy_no
    FROM trips
    WHERE passenger_count > 0 AND total_amount != 0 AND pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL
),
paired AS (SELECT *, count(*) OVER (PARTITION BY trip, copy_no) = 2 AS has_partner FROM numbered)
SELECT service, pickup_month, count(*) FILTER (is_charge) AS charges,
       count(*) FILTER (is_charge AND has_partner) AS cancelled,
       count(*) FILTER (NOT is_charge AND NOT has_partner) AS unmatched_reversals,
       avg(total_amount) FILTER (is_charge AND NOT has_partner) AS net_mean_amount
FROM paired
GROUP BY ALL
