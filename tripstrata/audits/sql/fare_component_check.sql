SELECT service, month_start, vendor_id, count(*) AS trips,
       count(*) FILTER (gap > 0.005) AS too_high, count(*) FILTER (gap < -0.005) AS too_low,
       coalesce(sum(abs(gap)) FILTER (abs(gap) > 0.005), 0) AS gap_sum
FROM (
    SELECT *, total_amount - list_sum([0, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
                                       congestion_surcharge, airport_fee, ehail_fee]) AS gap
    FROM kept
)
GROUP BY ALL
