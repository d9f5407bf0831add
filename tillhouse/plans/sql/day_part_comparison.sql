-- uses: _sold
WITH periods AS (
    SELECT day_of_week, time_period, count(DISTINCT order_id) AS order_count, count(*) AS line_count,
           count(DISTINCT (order_date, order_hour)) AS active_hours
    FROM _sold
    WHERE order_date IS NOT NULL AND order_time IS NOT NULL
    GROUP BY ALL
)
SELECT *, order_count / active_hours AS orders_per_hour,
       rank() OVER (PARTITION BY day_of_week ORDER BY orders_per_hour DESC)::INT AS busy_rank
FROM periods
