-- uses: _orders
SELECT order_id, order_date, order_time, working_hours FROM _orders
