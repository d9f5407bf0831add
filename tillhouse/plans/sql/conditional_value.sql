SELECT line_id, quantity, if(quantity > 0, 'sale', 'adjustment') AS kind FROM order_lines
