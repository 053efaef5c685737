SELECT service, month_start, pickup_ts, dropoff_ts, trip_distance, total_amount,
       CASE WHEN seconds <= 0 THEN 'no_duration'
            WHEN seconds > 6 * 3600 THEN 'too_long'
            WHEN trip_distance IS NULL OR trip_distance <= 0 THEN 'no_distance'
            WHEN trip_distance > seconds / 36 + 0.000001 THEN 'too_fast' END AS reason
FROM kept
WHERE reason IS NOT NULL
