-- uses: _sold
SELECT order_year, order_month, sum(revenue)::DOUBLE AS total_revenue,
       (sum(amount) FILTER (working_hours = 0))::DOUBLE AS off_hours_revenue,
       count(*) AS line_count, count(*) - count(amount) AS unvalued_lines,
       (sum(sum(revenue)) OVER (PARTITION BY order_year ORDER BY order_month))::DOUBLE AS year_to_date
FROM _sold
WHERE order_date IS NOT NULL
GROUP BY order_year, order_month
