-- uses: load_products_csv
SELECT * FROM load_products_csv
UNION ALL
SELECT * FROM products ANTI JOIN load_products_csv USING (product_id)
