SELECT service, month_start, raw_rows, coalesce(refined_rows, 0) AS refined_rows
FROM (SELECT service, file_month, month_start, count(*) AS raw_rows FROM trips GROUP BY ALL)
LEFT JOIN (SELECT service, file_month, count(*) AS refined_rows FROM kept GROUP BY ALL) USING (service, file_month)
WHERE file_month BETWEEN '2022-12' AND '2023-05' OR (service = 'yellow' AND file_month = '2023-06')
