-- uses: load_csv
SELECT line_id, order_id, product_id, quantity
FROM load_csv
WHERE line_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY file_name, line_no) = 1
