SELECT order_id, min(entered_at)::DATE AS order_date,
       strftime(min(entered_at), '%H:%M:%S') AS order_time, count(*) AS line_count
FROM incoming_lines ANTI JOIN order_headers USING (order_id)
WHERE order_id IS NOT NULL
GROUP BY order_id
