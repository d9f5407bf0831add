-- uses: _sold, merge_order_exports, _merged_headers
WITH versions AS (
    SELECT order_year, order_month, revenue, true AS was_in,
           (order_year, order_month) IS DISTINCT FROM (2015, 1) AS is_in
    FROM _sold
    UNION ALL
    SELECT 2015, 1,
           if(order_time BETWEEN '10:00:00' AND '23:00:00', price::DECIMAL(28, 2) * quantity, NULL),
           false, true
    FROM merge_order_exports
    JOIN _merged_headers USING (order_id, order_date)
    LEFT JOIN products USING (product_id)
    WHERE order_date BETWEEN DATE '2015-01-01' AND DATE '2015-01-31'
)
SELECT order_year, order_month, count(*) FILTER (was_in) AS lines_before,
       count(*) FILTER (is_in) AS lines_after, (sum(revenue) FILTER (is_in))::DOUBLE AS total_revenue
FROM versions
GROUP BY ALL
