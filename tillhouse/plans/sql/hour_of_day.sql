-- uses: _orders
SELECT order_id, order_date, order_time, order_hour FROM _orders
