SELECT pickup_month AS month, round(avg(total_amount)::DECIMAL(28, 10), 2)::DOUBLE AS mean_amount
FROM kept
WHERE service = 'yellow' AND pickup_month BETWEEN '2023-01' AND '2023-05'
GROUP BY 1
ORDER BY 1
