WITH RECURSIVE offers AS (
    SELECT service, month_start, delivered_at, count(*) FILTER (is_kept) AS offered_trips,
           row_number() OVER (PARTITION BY service, month_start ORDER BY delivered_at) AS turn
    FROM deliveries WHERE delivered_at IS NOT NULL GROUP BY service, month_start, delivered_at
),
holding(service, month_start, turn, trips_before) AS (
    SELECT service, month_start, 1, count(*) FILTER (is_kept AND delivered_at IS NULL)
    FROM deliveries GROUP BY service, month_start
    UNION ALL
    SELECT service, month_start, turn + 1, if(10 * offered_trips >= 9 * trips_before, offered_trips, trips_before)
    FROM holding JOIN offers USING (service, month_start, turn)
)
SELECT service, month_start, delivered_at, offered_trips,
       if(offered_trips > 0 AND 10 * offered_trips >= 9 * trips_before, 'accepted', 'held') AS decision,
       trips_before, if(decision = 'held', trips_before, offered_trips) AS trips_after
FROM offers JOIN holding USING (service, month_start, turn)
