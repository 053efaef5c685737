SELECT service, month_start, count(*) AS trips, count(district_fee) AS fee_values, sum(district_fee) AS fee_sum
FROM reloaded
GROUP BY ALL
