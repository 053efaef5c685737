WITH objects AS (
    SELECT 'trips' AS table_name,
           unnest([NULL, 'vendor_id', 'passenger_count', 'total_amount', 'pickup_ts', 'dropoff_ts', 'pickup_hour',
                   'pickup_minute', 'dropoff_hour', 'dropoff_minute', 'service', 'month_start']) AS column_name
    UNION ALL
    SELECT 'monthly_mean_amount', unnest([NULL, 'month_start', 'service', 'mean_amount'])
    UNION ALL
    SELECT 'hourly_mean_passengers', unnest([NULL, 'hour', 'mean_passengers'])
),
texts AS (
    SELECT translate(COLUMNS('_name'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           min(description) AS description
    FROM table_docs
    GROUP BY ALL
)
SELECT concat_ws('.', o.table_name, o.column_name) AS object,
       coalesce(IF(o.column_name IS NULL, description,
                   trim(regexp_replace(description, '[\t-\r\x{85}\pZ]+', ' ', 'g'), ' ')), '') AS comment
FROM objects o
LEFT JOIN texts t ON o.table_name = t.table_name AND o.column_name IS NOT DISTINCT FROM t.column_name
