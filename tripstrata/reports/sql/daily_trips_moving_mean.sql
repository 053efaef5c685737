WITH days AS (
    SELECT unnest(generate_series(min(month_start), last_day(max(month_start)), INTERVAL 1 DAY))::DATE AS pickup_date
    FROM trips
),
daily AS (
    SELECT service, pickup_date, count(total_amount) AS trips, coalesce(sum(total_amount), 0) AS revenue
    FROM (SELECT unnest(['green', 'yellow']) AS service, pickup_date FROM days)
    LEFT JOIN (SELECT service, pickup_ts::DATE AS pickup_date, total_amount FROM kept) USING (service, pickup_date)
    GROUP BY ALL
)
SELECT *, avg(daily.trips) OVER (PARTITION BY service ORDER BY pickup_date ROWS 6 PRECEDING) AS mean_trips_7d
FROM daily
