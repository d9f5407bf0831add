WITH lines AS (
    SELECT 'products' AS target_table, * FROM products_csv
    UNION ALL SELECT 'order_headers', * FROM order_headers_csv
    UNION ALL SELECT 'order_lines', * FROM order_lines_csv
)
SELECT target_table, file_name, line_no,
       [nullif(nullif(x, ''), '\N') FOR x IN string_split(regexp_replace(line_text, '\r$', ''), ',')]
           AS field,
       [if(regexp_full_match(x, '[+-]?\d+'), x, NULL) FOR x IN field] AS whole_number
FROM lines
WHERE line_no <> 1 AND line_text NOT IN ('', chr(13))
