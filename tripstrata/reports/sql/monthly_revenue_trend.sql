WITH monthly AS (
    SELECT service, pickup_month, date_trunc('month', pickup_ts) AS month, count(*) AS trips, sum(total_amount) AS revenue
    FROM kept
    GROUP BY ALL
)
SELECT m.service, m.pickup_month, m.trips, m.revenue, m.revenue / before.revenue AS ratio_to_previous,
       sum(m.revenue) OVER (PARTITION BY m.service, year(m.month) ORDER BY m.month) AS year_to_date
FROM monthly m
LEFT JOIN monthly before ON before.service = m.service AND before.month + INTERVAL 1 MONTH = m.month
