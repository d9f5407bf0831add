-- uses: _sold
SELECT order_id, order_date, order_time, line_id, product_id, quantity FROM _sold
