SELECT month_start, delivered_at, count(*) AS row_count, sum(total_amount) AS amount_sum
FROM later
GROUP BY 1, 2
QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY month_start)
