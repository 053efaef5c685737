WITH routes AS (
    SELECT service, pickup_month, pulocationid, dolocationid, count(*) AS n, avg(total_amount) AS mean_amount,
           row_number() OVER (PARTITION BY service, pickup_month ORDER BY count(*) DESC, pulocationid, dolocationid) AS place
    FROM kept
    WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT service, pickup_month, place::INTEGER AS route_rank, pulocationid, dolocationid,
       origin.zone_name AS from_name, target.zone_name AS to_name, n AS trips, mean_amount
FROM routes
LEFT JOIN taxi_zones origin ON origin.location_id = pulocationid
LEFT JOIN taxi_zones target ON target.location_id = dolocationid
WHERE place <= 10
