WITH banded AS (
    SELECT service, date_trunc('month', pickup_ts) AS month, total_amount,
           CASE WHEN trip_distance > 0 THEN ceil(4 * log2(trip_distance)) END AS band
    FROM kept
),
months AS (SELECT service, month, count(*) AS month_trips, avg(total_amount) AS month_mean FROM banded GROUP BY ALL),
bands AS (
    SELECT service, month, band, count(*) / any_value(month_trips) AS share, avg(total_amount) AS mean
    FROM banded JOIN months USING (service, month)
    GROUP BY ALL
),
prices AS (
    SELECT new.service, new.month, sum((new.share + old.share) / 2 * (new.mean - old.mean)) AS effect
    FROM bands new JOIN bands old
      ON new.service = old.service AND new.month = old.month + INTERVAL 1 MONTH AND new.band IS NOT DISTINCT FROM old.band
    GROUP BY ALL
)
SELECT new.service, strftime(new.month, '%Y-%m') AS pickup_month, new.month_mean AS mean_amount,
       new.month_mean - old.month_mean AS change, coalesce(effect, 0) AS price_effect,
       change - price_effect AS mix_effect
FROM months new
JOIN months old ON new.service = old.service AND new.month = old.month + INTERVAL 1 MONTH
LEFT JOIN prices ON prices.service = new.service AND prices.month = new.month
