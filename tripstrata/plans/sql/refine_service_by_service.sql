SELECT unnest(IF(service = 'green', [1, 2, 3], [2, 3])) AS run_no, *
FROM (SELECT service, month_start, count(*) AS trips, sum(total_amount) AS amount_sum FROM kept GROUP BY ALL)
