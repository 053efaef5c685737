SELECT coalesce(service, 'all') AS service, coalesce(pickup_month, 'all') AS pickup_month,
       coalesce(hour, 'all') AS pickup_hour, count(*) AS trips, avg(total_amount) AS mean_amount,
       avg(passenger_count) AS mean_passengers
FROM (SELECT *, strftime(pickup_ts, '%H') AS hour FROM kept) k
GROUP BY CUBE (k.service, k.pickup_month, k.hour)
HAVING count(*) > 0
