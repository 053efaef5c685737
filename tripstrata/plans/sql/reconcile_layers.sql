SELECT service, month_start, sum(landed)::BIGINT AS landed_rows, sum(raw)::BIGINT AS raw_rows,
       sum(if(is_kept, 0, raw))::BIGINT AS rejected_rows, sum(if(is_kept, raw, 0))::BIGINT AS refined_rows,
       CASE WHEN raw_rows = 0 THEN 'not_extracted'
            WHEN bool_or(landed != raw) THEN 'raw_outdated'
            ELSE 'in_step' END AS status
FROM (
    SELECT * EXCLUDE (delivered_at, is_newest), count(*) FILTER (is_newest) AS landed,
           count(*) FILTER (delivered_at IS NULL AND month_start BETWEEN '2023-01-01' AND '2023-05-01') AS raw
    FROM deliveries
    GROUP BY ALL
)
GROUP BY service, month_start
