SELECT service, month_start, count(*) AS trips, sum(passenger_count) AS passenger_sum,
       sum(total_amount) AS amount_sum
FROM reloaded
GROUP BY ALL
