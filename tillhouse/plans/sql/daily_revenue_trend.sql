-- uses: _days
SELECT order_date, earned::DOUBLE AS revenue,
       avg(earned) OVER (ORDER BY order_date ROWS 6 PRECEDING) AS average_7d,
       (sum(earned) OVER (PARTITION BY last_day(order_date) ORDER BY order_date))::DOUBLE
           AS month_to_date,
       (earned - lag(earned, 7) OVER (ORDER BY order_date))::DOUBLE AS week_change
FROM _days
