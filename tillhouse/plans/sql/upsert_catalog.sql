-- uses: _released_products, load_product_types_csv
WITH recipes AS (
    SELECT * FROM load_product_types_csv
    UNION ALL
    SELECT * FROM product_types ANTI JOIN load_product_types_csv USING (product_type_id)
)
SELECT n.*, r.name, r.category, r.ingredients, o.price AS old_price,
       CASE WHEN o.product_id IS NULL THEN 'inserted'
            WHEN n.product_id NOT IN (SELECT product_id FROM load_products_csv) THEN 'absent'
            WHEN (n.product_type_id, n.size, n.price)
                 IS DISTINCT FROM (o.product_type_id, o.size, o.price) THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM _released_products n
LEFT JOIN products o ON n.product_id = o.product_id
LEFT JOIN recipes r ON n.product_type_id = r.product_type_id
