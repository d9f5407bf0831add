-- uses: load_quoted_csv
SELECT product_type_id, name, category, ingredients
FROM load_quoted_csv
WHERE product_type_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_type_id ORDER BY file_name, line_no) = 1
