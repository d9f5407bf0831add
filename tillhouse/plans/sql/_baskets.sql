-- uses: _sold
SELECT DISTINCT order_id, product_type_id AS recipe FROM _sold WHERE product_type_id IS NOT NULL
