SELECT coalesce(max(line_id) + 1, 1) AS next_id FROM order_lines
