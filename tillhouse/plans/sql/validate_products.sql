SELECT arrival_id, product_id,
       if(product_id IN (SELECT product_id FROM products), NULL, 'unknown_product') AS reason
FROM incoming_lines
