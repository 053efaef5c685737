SELECT request_id,
       CASE WHEN first_month IS NULL OR last_month IS NULL THEN 'bad_date'
            WHEN last_month < first_month THEN 'reversed'
            WHEN services IS NULL OR len(services) = 0 THEN 'no_service'
            WHEN len([name FOR name IN services IF name IN ('green', 'yellow')]) < len(services) THEN 'unknown_service'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'ok'
            THEN (date_diff('month', first_month, last_month) + 1) * len(list_distinct(services)) END AS file_count
FROM ranges
