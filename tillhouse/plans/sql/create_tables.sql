SELECT 'order_headers' AS table_name, count(*) AS row_count FROM order_headers
UNION ALL SELECT 'order_lines', count(*) FROM order_lines
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'product_types', count(*) FROM product_types
