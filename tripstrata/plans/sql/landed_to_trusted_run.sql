WITH loaded AS (SELECT * FROM kept WHERE file_month BETWEEN '2023-01' AND '2023-05')
SELECT 'monthly_mean_amount' AS indicator, pickup_month AS period, service,
       round(avg(total_amount)::DECIMAL(28, 10), 2)::DOUBLE AS mean_value
FROM loaded
GROUP BY ALL
UNION ALL
SELECT 'hourly_mean_passengers', strftime(pickup_ts, '%H'), 'all',
       round(avg(passenger_count)::DECIMAL(28, 10), 2)::DOUBLE
FROM loaded
GROUP BY ALL
