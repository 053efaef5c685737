WITH spans AS (
    SELECT *, coalesce(delivered_at, '-infinity') AS since,
           lead(delivered_at, 1, 'infinity') OVER (PARTITION BY service, month_start ORDER BY since) AS till
    FROM (SELECT DISTINCT service, month_start, delivered_at FROM deliveries WHERE is_kept)
),
counted AS (
    SELECT d.service, strftime(pickup_ts, '%Y-%m') AS pickup_month, total_amount, since, till
    FROM deliveries d JOIN spans s
      ON d.service = s.service AND d.month_start = s.month_start AND d.delivered_at IS NOT DISTINCT FROM s.delivered_at
    WHERE is_kept
)
SELECT service, pickup_month, nullif(moment, '-infinity') AS as_of,
       count(*) FILTER (since <= moment AND moment < till) AS trips,
       avg(total_amount) FILTER (since <= moment AND moment < till) AS mean_amount
FROM (SELECT DISTINCT service, pickup_month, unnest([since, till]) AS moment FROM counted)
JOIN counted USING (service, pickup_month)
WHERE moment < 'infinity'
GROUP BY ALL
