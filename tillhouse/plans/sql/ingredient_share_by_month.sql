-- uses: _sold, _recipe_ingredients
SELECT ingredient, order_year, order_month, count(*) AS line_count, sum(quantity)::BIGINT AS units,
       100 * sum(quantity) / nullif(any_value(month_units), 0) AS pct_of_units
FROM (SELECT *, sum(quantity) OVER (PARTITION BY order_year, order_month) AS month_units FROM _sold)
JOIN _recipe_ingredients USING (product_type_id)
GROUP BY ALL
