SELECT service, month_start, count(*) AS trips, sum(total_amount) AS amount_sum
FROM (
    FROM (FROM deliveries WHERE is_kept AND (delivered_at IS NULL OR (service = 'green' AND is_newest)))
    QUALIFY delivered_at IS NOT DISTINCT FROM max(delivered_at) OVER (PARTITION BY service, month_start)
)
GROUP BY ALL
