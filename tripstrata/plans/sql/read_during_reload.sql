SELECT unnest(['before', 'during']) AS opened, *
FROM (SELECT service, month_start, count(*) AS trips, sum(total_amount) AS amount_sum FROM kept GROUP BY ALL)
UNION ALL
SELECT 'after', service, month_start, count(*), sum(total_amount) FROM reloaded GROUP BY ALL
