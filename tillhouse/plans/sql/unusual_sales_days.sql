-- uses: _days
WITH medians AS (
    SELECT order_date, order_count,
           median(order_count::DOUBLE) OVER (PARTITION BY dayofweek(order_date)) AS usual_orders
    FROM _days
)
SELECT *,
       median(abs(order_count - usual_orders)) OVER (PARTITION BY dayofweek(order_date))
           AS usual_deviation,
       CASE WHEN order_count > usual_orders + 5 * usual_deviation THEN 'high'
            WHEN order_count < usual_orders - 5 * usual_deviation THEN 'low'
            ELSE 'normal' END AS verdict
FROM medians
