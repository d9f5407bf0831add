-- uses: _sold
SELECT day_of_week, order_hour, time_period, count(*) AS order_count,
       count(DISTINCT order_id) AS distinct_orders
FROM _sold
GROUP BY ALL
