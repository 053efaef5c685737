SELECT *, trips / sum(trips) OVER (PARTITION BY service, file_month) AS share_of_file,
       trips / sum(trips) OVER (PARTITION BY service, pickup_month) AS share_of_month
FROM (
    SELECT service, file_month, pickup_month, date_diff('month', pickup_ts, month_start)::INTEGER AS months_late,
           count(*) AS trips
    FROM kept
    GROUP BY ALL
)
