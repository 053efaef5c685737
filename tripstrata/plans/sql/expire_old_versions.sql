WITH held AS (
    SELECT service, month_start, delivered_at, count(*) AS trips,
           dense_rank() OVER (ORDER BY delivered_at DESC NULLS LAST) AS age
    FROM deliveries WHERE is_kept AND (delivered_at IS NULL OR service = 'yellow')
    GROUP BY service, month_start, delivered_at
)
SELECT service, month_start, delivered_at, trips,
       CASE WHEN successor IS NULL THEN 'current' WHEN successor < 3 THEN 'retained' ELSE 'expired' END AS state,
       if(state = 'expired', 0, trips) AS stored_trips
FROM (SELECT *, lag(age) OVER (PARTITION BY service, month_start ORDER BY age) AS successor FROM held)
