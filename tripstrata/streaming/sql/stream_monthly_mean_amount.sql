SELECT date_trunc('month', pickup_ts)::DATE AS month_start, service, count(*) AS trips,
       round(avg(total_amount)::DECIMAL(28, 10), 2)::DOUBLE AS mean_amount
FROM kept
GROUP BY 1, 2
