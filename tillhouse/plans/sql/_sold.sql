-- uses: _orders, _menu
SELECT *, coalesce(flagged, 0) AS has_keyword, price::DECIMAL(28, 2) * quantity AS amount,
       if(working_hours = 1, amount, NULL) AS revenue
FROM order_lines JOIN _orders USING (order_id) LEFT JOIN _menu USING (product_id)
