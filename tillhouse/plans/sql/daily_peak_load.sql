-- uses: _sold
WITH loads AS (
    SELECT order_id, order_date, order_time, second_no, sum(greatest(quantity, 0)) AS units
    FROM _sold
    WHERE order_date IS NOT NULL AND order_time IS NOT NULL
    GROUP BY ALL
), spans AS (
    SELECT order_date, order_time AS peak_end, (sum(units) OVER last_hour)::BIGINT AS peak_units,
           count(*) OVER last_hour AS peak_orders,
           (sum(units) OVER (PARTITION BY order_date))::BIGINT AS day_units
    FROM loads
    WINDOW last_hour AS (PARTITION BY order_date ORDER BY second_no RANGE 3599 PRECEDING)
)
SELECT * FROM spans
QUALIFY row_number() OVER (PARTITION BY order_date ORDER BY peak_units DESC, peak_end) = 1
