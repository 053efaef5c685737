WITH RECURSIVE remaining AS (
    SELECT service, pickup_month, total_amount, 0 AS pass FROM kept
    UNION ALL
    SELECT service, pickup_month, total_amount, pass + 1
    FROM (
        SELECT *, abs(total_amount - avg(total_amount) OVER month) > 5 * stddev_pop(total_amount) OVER month + 1e-9
                  AS is_extreme
        FROM remaining
        WINDOW month AS (PARTITION BY service, pickup_month)
    )
    QUALIFY NOT is_extreme AND bool_or(is_extreme) OVER (PARTITION BY service, pickup_month)
)
SELECT service, pickup_month, max(n) AS trips, max(n) - min(n) AS removed, max(pass) AS rounds,
       arg_max(mean, pass) AS clipped_mean
FROM (SELECT service, pickup_month, pass, count(*) AS n, avg(total_amount) AS mean FROM remaining GROUP BY ALL)
GROUP BY ALL
