WITH changes AS (
    SELECT service, unnest([pickup_ts, dropoff_ts]) AS moment, unnest([1, -1]) AS change FROM kept WHERE seconds > 0
),
under_way AS (SELECT *, sum(change) OVER (PARTITION BY service ORDER BY moment)::BIGINT AS n FROM changes)
SELECT service, moment::DATE AS pickup_date, max(n) AS peak_trips, first(moment ORDER BY n DESC, moment) AS peak_at
FROM under_way
WHERE change = 1
GROUP BY 1, 2
