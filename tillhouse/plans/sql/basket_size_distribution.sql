-- uses: _orders
WITH sizes AS (
    SELECT order_id, time_period, coalesce(sum(quantity), 0)::BIGINT AS units
    FROM _orders LEFT JOIN order_lines USING (order_id)
    GROUP BY ALL
)
SELECT time_period, units, count(*) AS order_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY time_period) AS pct_orders,
       100 * sum(count(*)) OVER (PARTITION BY time_period ORDER BY units)
           / sum(count(*)) OVER (PARTITION BY time_period) AS cumulative_pct
FROM sizes
GROUP BY time_period, units
