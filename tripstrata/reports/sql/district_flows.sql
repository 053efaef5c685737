SELECT service, coalesce(origin.district, 'unknown') AS from_district, coalesce(target.district, 'unknown') AS to_district,
       count(*) AS trips, sum(passenger_count) AS passengers, sum(total_amount) AS revenue,
       count(*) FILTER (origin.zone_kind = 'airport' OR target.zone_kind = 'airport') AS airport_trips
FROM kept
LEFT JOIN taxi_zones origin ON origin.location_id = pulocationid
LEFT JOIN taxi_zones target ON target.location_id = dolocationid
GROUP BY ALL
