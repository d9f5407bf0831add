-- uses: maintain_sales_fact
SELECT year(order_date)::INT AS order_year, month(order_date)::INT AS order_month, category,
       count(*) AS line_count, count(arrival_id) AS added_lines, sum(quantity)::BIGINT AS units,
       (sum(price::DECIMAL(28, 2) * quantity) FILTER (working_hours = 1))::DOUBLE AS total_revenue,
       CASE added_lines WHEN 0 THEN 'unchanged' WHEN line_count THEN 'inserted' ELSE 'updated' END
           AS outcome
FROM maintain_sales_fact
GROUP BY order_year, order_month, category
