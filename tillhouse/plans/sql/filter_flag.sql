-- uses: _sold
SELECT order_id, order_date, order_time, season, working_hours, line_id, product_id, quantity
FROM _sold
WHERE working_hours = 1
