SELECT service, month_start, delivered_at, row_count,
       length(replace(days, 'x', ''))::INTEGER AS empty_days,
       list_max([length(gap) FOR gap IN string_split(days, 'x')])::INTEGER AS longest_gap_days,
       length(string_split(days, 'x')[-1])::INTEGER AS empty_days_at_end
FROM (
    -- One character for each day of the month: x if it has a pickup.
    SELECT *, array_to_string([if(list_contains(dates, month_start + n::INTEGER), 'x', '-')
                               FOR n IN range(day(last_day(month_start)))], '') AS days
    FROM (
        SELECT service, month_start, delivered_at, count(*) AS row_count, list(DISTINCT pickup_ts::DATE) AS dates
        FROM deliveries
        GROUP BY ALL
    )
)
