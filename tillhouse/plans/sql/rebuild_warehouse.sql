-- uses: load_products_csv, load_product_types_csv, load_order_headers_csv, load_order_lines_csv
SELECT year(order_date)::INT AS order_year, month(order_date)::INT AS order_month,
       count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       sum(quantity)::BIGINT AS units,
       (sum(quantity) FILTER (contains(lower(ingredients), 'olives')))::BIGINT AS keyword_units,
       (sum(price::DECIMAL(28, 2) * quantity)
           FILTER (order_time BETWEEN '10:00:00' AND '23:00:00'))::DOUBLE AS total_revenue
FROM load_order_lines_csv
JOIN load_order_headers_csv USING (order_id)
LEFT JOIN load_products_csv USING (product_id)
LEFT JOIN load_product_types_csv USING (product_type_id)
GROUP BY ALL
