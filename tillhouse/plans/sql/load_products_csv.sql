-- uses: _plain_fields
SELECT field[1] AS product_id, field[2] AS product_type_id, field[3] AS size,
       TRY_CAST(if(regexp_full_match(field[4], '[+-]?\d+(\.\d+)?'), field[4], NULL) AS DECIMAL(12, 2))
           AS price
FROM _plain_fields
WHERE target_table = 'products' AND product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY file_name, line_no) = 1
