-- uses: _orders
SELECT order_id, order_year, order_month, day_of_week FROM _orders
