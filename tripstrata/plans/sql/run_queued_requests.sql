WITH files AS (
    SELECT service, month_start, delivered_at, count(*) AS raw_rows, count(*) FILTER (is_kept) AS kept_trips
    FROM deliveries GROUP BY ALL
),
found AS (
    SELECT request_id, requested_at, files.*
    FROM ranges JOIN (SELECT request_id, requested_at FROM load_requests) USING (request_id)
    JOIN files ON list_contains(services, service) AND month_start BETWEEN first_month AND last_month
        AND coalesce(delivered_at <= requested_at, true)
    WHERE len([name FOR name IN services IF name IN ('green', 'yellow')]) = len(services)
    QUALIFY row_number() OVER (PARTITION BY request_id, service, month_start ORDER BY delivered_at DESC NULLS LAST) = 1
)
SELECT * EXCLUDE (requested_at) FROM found
QUALIFY row_number() OVER (PARTITION BY service, month_start, delivered_at ORDER BY requested_at, request_id) = 1
