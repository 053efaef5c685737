-- Relations that every statement may use. NaN is null in all of them.
WITH
first_rows AS (
    SELECT 'yellow' AS service, * RENAME (tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts)
    FROM yellow_trips
    UNION ALL BY NAME
    SELECT 'green' AS service, * RENAME (lpep_pickup_datetime AS pickup_ts, lpep_dropoff_datetime AS dropoff_ts)
    FROM green_trips
),
-- Every first-delivered row of both services.
trips AS (
    SELECT service, file_month, CAST(file_month || '-01' AS DATE) AS month_start, vendorid AS vendor_id,
           pickup_ts, dropoff_ts, store_and_fwd_flag, pulocationid, dolocationid,
           [value FOR value IN [COLUMNS('_(count|distance|amount|tax|fee|surcharge|type)$|^extra$|^ratecodeid$')]
            IF NOT isnan(value)][1]
    FROM first_rows
),
-- The trips that pass the quality filter.
kept AS (
    SELECT *, strftime(pickup_ts, '%Y-%m') AS pickup_month,
           (epoch_us(dropoff_ts) - epoch_us(pickup_ts)) / 1e6 AS seconds
    FROM trips
    WHERE passenger_count > 0 AND total_amount > 0 AND pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL
),
-- Every row of the later yellow deliveries.
later AS (
    SELECT 'yellow' AS service, file_month, CAST(file_month || '-01' AS DATE) AS month_start, delivered_at,
           vendorid AS vendor_id, tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts,
           store_and_fwd_flag, pulocationid, dolocationid,
           [value FOR value IN [COLUMNS('_(count|distance|amount|tax|fee|surcharge|type)$|^extra$|^ratecodeid$')::DOUBLE]
            IF NOT isnan(value)][1]
    FROM yellow_updates
),
latest_kept AS (
    SELECT *
    FROM (FROM later QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY file_month))
    WHERE passenger_count > 0 AND total_amount > 0 AND pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL
),
-- The kept trips once each month's latest yellow delivery has been reloaded.
reloaded AS (
    SELECT * EXCLUDE (pickup_month, seconds) FROM kept ANTI JOIN latest_kept USING (service, file_month)
    UNION ALL BY NAME
    SELECT * FROM latest_kept
),
-- The later green deliveries, with null for each text cell that can't be read.
later_green AS (
    SELECT 'green' AS service, CAST(file_month || '-01' AS DATE) AS month_start, delivered_at,
           vendorid AS vendor_id, times[1] AS pickup_ts, times[2] AS dropoff_ts,
           numbers[1] AS passenger_count, numbers[2] AS total_amount
    FROM (
        SELECT *,
               [CASE WHEN regexp_full_match(cell, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3])(:[0-5][0-9]){2} *')
                          AND cell NOT LIKE '%0000-%' THEN TRY_CAST(trim(cell) AS TIMESTAMP) END
                FOR cell IN [lpep_pickup_datetime, lpep_dropoff_datetime]] AS times,
               [CASE WHEN regexp_full_match(cell, ' *-?[0-9]+([.][0-9]+)? *') THEN TRY_CAST(cell AS DOUBLE) END
                FOR cell IN [passenger_count, total_amount]] AS numbers
        FROM green_updates
    )
),
-- The rows of all deliveries of both services. A first delivery has no delivered_at.
deliveries AS (
    SELECT service, month_start, delivered_at, vendor_id, pickup_ts, dropoff_ts, passenger_count, total_amount,
           coalesce(passenger_count > 0 AND total_amount > 0 AND pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL,
                    false) AS is_kept,
           delivered_at IS NOT DISTINCT FROM max(delivered_at) OVER (PARTITION BY service, month_start) AS is_newest
    FROM (FROM trips UNION ALL BY NAME FROM later UNION ALL BY NAME FROM later_green)
),
-- Load requests with the first and last month of their range, null for an invalid date.
ranges AS (
    SELECT request_id, services, months[1] AS first_month, months[2] AS last_month
    FROM (
        SELECT *, [CASE WHEN regexp_full_match(typed, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND typed NOT LIKE '%0000'
                        THEN date_trunc('month', try_strptime(typed, '%d/%m/%Y'))::DATE END
                   FOR typed IN [date_start, date_end]] AS months
        FROM load_requests
    )
),
requested AS (
    SELECT request_id, services, unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH))::DATE AS month_start
    FROM ranges
    WHERE first_month <= last_month
)
