WITH versions AS (
    SELECT service, pickup_ts, total_amount AS old_amount FROM kept
    UNION ALL BY NAME
    SELECT service, pickup_ts, total_amount AS new_amount FROM reloaded
)
SELECT date_trunc('month', pickup_ts)::DATE AS month_start, service,
       round(avg(old_amount)::DECIMAL(28, 10), 2)::DOUBLE AS old_mean,
       round(avg(new_amount)::DECIMAL(28, 10), 2)::DOUBLE AS new_mean
FROM versions
GROUP BY 1, 2
