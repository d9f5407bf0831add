-- uses: _sold
WITH recipes AS (
    SELECT order_year, order_month, product_type_id, has_keyword, sum(quantity)::BIGINT AS units
    FROM _sold
    WHERE order_date IS NOT NULL AND product_type_id IS NOT NULL
    GROUP BY ALL
    HAVING sum(quantity) > 0
)
SELECT order_year, order_month, count(*) AS recipe_count,
       100 * avg(has_keyword) AS pct_of_recipes,
       100 * sum(units * has_keyword) / sum(units) AS pct_of_units,
       median(units) FILTER (has_keyword = 1) AS median_units_with,
       median(units) FILTER (has_keyword = 0) AS median_units_without,
       avg(units) FILTER (has_keyword = 1) / avg(units) AS preference_index
FROM recipes
GROUP BY order_year, order_month
