SELECT environment, service, date_trunc('month', pickup_ts)::DATE AS month_start, count(*) AS trips,
       round(avg(total_amount)::DECIMAL(28, 10), 2)::DOUBLE AS mean_amount
FROM (SELECT 'prod' AS environment, * FROM kept
      UNION ALL SELECT 'dev', * FROM kept WHERE file_month BETWEEN '2023-01' AND '2023-05')
GROUP BY ALL
