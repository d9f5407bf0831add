SELECT * FROM order_lines
UNION ALL
SELECT line_id, order_id, product_id, quantity FROM incoming_lines
