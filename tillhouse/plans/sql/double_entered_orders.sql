-- uses: _sold
WITH contents AS (
    SELECT order_id, order_date, second_no, count(*) AS line_count,
           list((product_id, quantity) ORDER BY product_id, quantity) AS content
    FROM _sold
    WHERE order_date IS NOT NULL AND order_time IS NOT NULL
    GROUP BY ALL
)
SELECT order_id, lag(order_id) OVER alike AS previous_order_id, order_date,
       second_no - lag(second_no) OVER alike AS seconds_apart, line_count
FROM contents
WINDOW alike AS (PARTITION BY order_date, content ORDER BY second_no, order_id)
QUALIFY seconds_apart <= 60
