-- uses: _plain_fields
SELECT file_name, line_no, TRY_CAST(whole_number[1] AS BIGINT) AS line_id,
       TRY_CAST(whole_number[2] AS BIGINT) AS order_id, field[3] AS product_id,
       TRY_CAST(whole_number[4] AS INT) AS quantity
FROM _plain_fields
WHERE target_table = 'order_lines'
