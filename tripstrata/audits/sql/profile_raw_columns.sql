WITH cells AS (
    SELECT 'yellow' AS service, *
    FROM (UNPIVOT (SELECT file_month, {'text': COLUMNS(* EXCLUDE file_month)::VARCHAR, 'kind': typeof(COLUMNS(* EXCLUDE file_month))}
                   FROM yellow_trips) ON COLUMNS(* EXCLUDE file_month))
    UNION ALL
    SELECT 'green', *
    FROM (UNPIVOT (SELECT file_month, {'text': COLUMNS(* EXCLUDE file_month)::VARCHAR, 'kind': typeof(COLUMNS(* EXCLUDE file_month))}
                   FROM green_trips) ON COLUMNS(* EXCLUDE file_month))
),
typed AS (
    SELECT service, file_month, lower(name) AS field_name, value.text AS text,
           CASE WHEN value.kind IN ('DOUBLE', 'BIGINT') THEN try_cast(value.text AS DOUBLE) END AS number,
           coalesce(isnan(number), false) AS is_nan
    FROM cells
)
SELECT service, file_month, field_name, count(*) AS row_count,
       count(*) FILTER (text IS NULL) AS null_count, count(*) FILTER (is_nan) AS nan_count,
       count(DISTINCT IF(number = 0, '0', text)) FILTER (NOT is_nan) AS distinct_count,
       min(number) FILTER (NOT is_nan) AS min_value, max(number) FILTER (NOT is_nan) AS max_value
FROM typed
GROUP BY ALL
