-- uses: _sold
SELECT order_id, h.order_date, count(line_id) AS line_count,
       count(DISTINCT product_id) AS distinct_products, sum(quantity)::BIGINT AS units,
       sum(amount)::DOUBLE AS order_value, coalesce(max(has_keyword), 0) AS has_keyword,
       first(product_id ORDER BY amount DESC, line_id) FILTER (amount IS NOT NULL) AS main_product_id
FROM order_headers h LEFT JOIN _sold USING (order_id)
GROUP BY ALL
