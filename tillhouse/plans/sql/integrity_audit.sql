-- uses: _orders
WITH checks(check_name, passed) AS (
    SELECT 'line_without_header', order_id IN (SELECT order_id FROM order_headers) FROM order_lines
    UNION ALL SELECT 'line_unknown_product', product_id IN (SELECT product_id FROM products)
              FROM order_lines
    UNION ALL SELECT 'line_bad_quantity', quantity >= 1 FROM order_lines
    UNION ALL SELECT 'order_without_lines', order_id IN (SELECT order_id FROM order_lines) FROM _orders
    UNION ALL SELECT 'order_null_date', order_date IS NOT NULL FROM _orders
    UNION ALL SELECT 'order_bad_time', order_time IS NOT NULL FROM _orders
    UNION ALL SELECT 'order_outside_hours', order_time IS NULL OR working_hours = 1 FROM _orders
    UNION ALL SELECT 'product_unknown_type',
                     product_type_id IN (SELECT product_type_id FROM product_types) FROM products
    UNION ALL SELECT 'product_null_price', price IS NOT NULL FROM products
    UNION ALL SELECT 'type_without_products',
                     product_type_id IN (SELECT product_type_id FROM products) FROM product_types
), rules(check_name) AS (
    VALUES ('line_without_header'), ('line_unknown_product'), ('line_bad_quantity'),
           ('order_without_lines'), ('order_null_date'), ('order_bad_time'), ('order_outside_hours'),
           ('product_unknown_type'), ('product_null_price'), ('type_without_products')
)
SELECT r.check_name, count(c.check_name) AS checked_rows,
       count(c.check_name) FILTER (passed IS NOT TRUE) AS failed_rows
FROM rules r LEFT JOIN checks c ON r.check_name = c.check_name
GROUP BY ALL
