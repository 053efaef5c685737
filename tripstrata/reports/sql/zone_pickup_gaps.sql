WITH waits AS (
    SELECT pulocationid, pickup_ts,
           epoch(lead(pickup_ts) OVER (PARTITION BY pulocationid ORDER BY pickup_ts) - pickup_ts) AS gap
    FROM kept
    WHERE pulocationid IS NOT NULL AND pickup_month = file_month
)
SELECT pulocationid, count(*) AS gaps, median(gap) AS median_gap_seconds, max(gap) AS longest_gap_seconds,
       first(pickup_ts ORDER BY gap DESC, pickup_ts) AS longest_gap_start
FROM waits
WHERE gap IS NOT NULL
GROUP BY 1
