-- uses: _orders
SELECT order_id, order_date, season FROM _orders
