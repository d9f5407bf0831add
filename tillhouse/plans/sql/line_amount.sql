SELECT line_id, (price::DECIMAL(28, 2) * quantity)::DOUBLE AS amount
FROM order_lines LEFT JOIN products USING (product_id)
