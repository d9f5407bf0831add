SELECT product_id, line_id, order_id, quantity, product_type_id, size, price
FROM order_lines LEFT JOIN products USING (product_id)
