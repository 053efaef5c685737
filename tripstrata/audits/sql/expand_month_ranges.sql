SELECT request_id, strftime(month_start, '%Y-%m') AS month, month_start FROM requested
