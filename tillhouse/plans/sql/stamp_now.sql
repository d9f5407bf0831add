SELECT arrival_id, entered_at::DATE AS order_date, strftime(entered_at, '%H:%M:%S') AS order_time
FROM incoming_lines
