-- uses: _sold
SELECT order_id, order_date, order_time, line_id, quantity, product_id, product_type_id, size, price,
       name, category, ingredients, season, working_hours, has_keyword
FROM _sold
