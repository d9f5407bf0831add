-- uses: _sold
WITH calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date
    FROM _sold
)
SELECT order_date, coalesce(sum(revenue), 0) AS earned, count(DISTINCT order_id) AS order_count
FROM calendar LEFT JOIN _sold USING (order_date)
GROUP BY order_date
