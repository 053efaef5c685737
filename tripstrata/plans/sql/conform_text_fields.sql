WITH cells AS (
    SELECT *, [nullif(trim(cell, ' '), '') FOR cell IN [lpep_pickup_datetime, lpep_dropoff_datetime]] AS time_cells,
           [nullif(trim(cell, ' '), '') FOR cell IN [passenger_count, total_amount]] AS number_cells
    FROM green_updates
),
parsed AS (
    SELECT *,
           [CASE WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AND cell NOT LIKE '0000%'
                 THEN try_cast(cell AS TIMESTAMP) END FOR cell IN time_cells] AS times,
           [CASE WHEN regexp_full_match(cell, '-?\d+(\.\d+)?')
                 THEN try_cast(cell AS DOUBLE) END FOR cell IN number_cells] AS numbers
    FROM cells
)
SELECT vendorid, times[1] AS lpep_pickup_datetime, times[2] AS lpep_dropoff_datetime, store_and_fwd_flag,
       ratecodeid::DOUBLE AS ratecodeid, pulocationid, dolocationid, numbers[1] AS passenger_count,
       [value FOR value IN [COLUMNS(['trip_distance', 'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount'])]
        IF NOT isnan(value)][1],
       NULL::DOUBLE AS ehail_fee, IF(isnan(improvement_surcharge), NULL, improvement_surcharge) AS improvement_surcharge,
       numbers[2] AS total_amount, payment_type::DOUBLE AS payment_type, trip_type::DOUBLE AS trip_type,
       IF(isnan(congestion_surcharge), NULL, congestion_surcharge) AS congestion_surcharge,
       'green' AS service, CAST(file_month || '-01' AS DATE) AS month_start,
       concat_ws(',',
           CASE WHEN time_cells[1] IS NOT NULL AND times[1] IS NULL THEN 'lpep_pickup_datetime' END,
           CASE WHEN time_cells[2] IS NOT NULL AND times[2] IS NULL THEN 'lpep_dropoff_datetime' END,
           CASE WHEN number_cells[1] IS NOT NULL AND numbers[1] IS NULL THEN 'passenger_count' END,
           CASE WHEN number_cells[2] IS NOT NULL AND numbers[2] IS NULL THEN 'total_amount' END) AS bad_fields
FROM parsed
