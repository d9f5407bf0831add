SELECT *, coalesce(order_id IN (SELECT order_id FROM order_headers), false) AS has_header
FROM order_lines
