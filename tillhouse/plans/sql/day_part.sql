-- uses: _orders
SELECT order_id, order_date, order_time, time_period FROM _orders
