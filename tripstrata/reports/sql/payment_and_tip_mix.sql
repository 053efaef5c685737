SELECT service, pickup_month, CASE payment_type WHEN 1 THEN 'card' WHEN 2 THEN 'cash' ELSE 'other' END AS payment,
       count(*) AS trips, count(*) / sum(count(*)) OVER (PARTITION BY service, pickup_month) AS trip_share,
       avg(total_amount) AS mean_amount, count(*) FILTER (tip_amount > 0) AS tipped_trips,
       coalesce(sum(tip_amount) FILTER (tip_amount > 0), 0) / sum(total_amount) AS tip_share
FROM kept
GROUP BY 1, 2, 3
