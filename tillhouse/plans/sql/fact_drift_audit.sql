-- uses: maintain_sales_fact, upsert_catalog
WITH compared AS (
    SELECT k.line_id, k.order_id, 'changed' AS drift,
           concat_ws(',',
               if(k.category IS DISTINCT FROM n.category, 'category', NULL),
               if(k.has_keyword <> coalesce(contains(lower(n.ingredients), 'olives'), false)::INT,
                  'has_keyword', NULL),
               if(k.ingredients IS DISTINCT FROM n.ingredients, 'ingredients', NULL),
               if(k.name IS DISTINCT FROM n.name, 'name', NULL),
               if(k.price IS DISTINCT FROM n.price, 'price', NULL),
               if(k.product_type_id IS DISTINCT FROM n.product_type_id, 'product_type_id', NULL),
               if(k.size IS DISTINCT FROM n.size, 'size', NULL)
           ) AS changed_columns,
           k.price AS kept_price, n.price AS rebuilt_price
    FROM maintain_sales_fact k LEFT JOIN upsert_catalog n USING (product_id)
)
SELECT * FROM compared WHERE changed_columns <> ''
UNION ALL
SELECT line_id, order_id, 'missing', NULL, NULL, price
FROM order_lines LEFT JOIN upsert_catalog USING (product_id)
WHERE order_id IN (SELECT order_id FROM ingest_lines WHERE created_header)
