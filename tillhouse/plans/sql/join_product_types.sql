-- uses: _menu
SELECT product_type_id, product_id, line_id, order_id, quantity, size, price, name, category,
       ingredients
FROM order_lines LEFT JOIN _menu USING (product_id)
