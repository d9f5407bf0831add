-- uses: _baskets
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY recipe) AS orders FROM _baskets)
SELECT a.recipe AS type_a, b.recipe AS type_b, count(*) AS pair_orders, a.orders AS orders_a,
       b.orders AS orders_b, count(*) / a.orders AS confidence,
       count(*) * (SELECT count(DISTINCT order_id) FROM _baskets) / (a.orders * b.orders) AS lift
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.recipe < b.recipe
GROUP BY a.recipe, b.recipe, a.orders, b.orders
HAVING count(*) >= 5
