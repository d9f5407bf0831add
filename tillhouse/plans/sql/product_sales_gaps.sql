-- uses: _sold
WITH days AS (
    SELECT product_id, order_date, order_date - lag(order_date) OVER timeline - 1 AS gap,
           order_date - (row_number() OVER timeline)::INT AS island
    FROM (SELECT DISTINCT product_id, order_date FROM _sold WHERE quantity > 0)
    WHERE order_date IS NOT NULL
    WINDOW timeline AS (PARTITION BY product_id ORDER BY order_date)
)
SELECT product_id, count(order_date)::INT AS selling_days, min(order_date) AS first_sold,
       max(order_date) AS last_sold, max(streak)::INT AS longest_streak,
       if(selling_days = 1, 0, max(gap))::INT AS longest_gap,
       ((SELECT max(order_date) FROM order_headers) - last_sold)::INT AS idle_days
FROM products
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY product_id, island) AS streak FROM days)
    USING (product_id)
GROUP BY product_id
