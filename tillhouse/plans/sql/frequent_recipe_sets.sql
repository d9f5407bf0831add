-- uses: _baskets
WITH RECURSIVE holders(order_id, recipe_set, last_recipe, set_size, order_count, total) AS (
    SELECT order_id, recipe, recipe, 1, count(*) OVER (PARTITION BY recipe) AS n,
           (SELECT count(DISTINCT order_id) FROM _baskets) AS total
    FROM _baskets
    QUALIFY n >= 10 AND 1000 * n >= total
    UNION ALL
    SELECT order_id, recipe_set || '|' || recipe, recipe, set_size + 1,
           count(*) OVER (PARTITION BY recipe_set, recipe) AS n, total
    FROM holders JOIN _baskets USING (order_id)
    WHERE recipe > last_recipe
    QUALIFY n >= 10 AND 1000 * n >= total
)
SELECT DISTINCT recipe_set, set_size, order_count, order_count / total AS support FROM holders
