-- uses: _plain_fields, load_quoted_csv
WITH keyed AS (
    SELECT target_table, file_name, line_no,
           if(target_table = 'products', field[1], TRY_CAST(whole_number[1] AS BIGINT)::TEXT) AS id
    FROM _plain_fields
    UNION ALL
    SELECT 'product_types', file_name, line_no, product_type_id FROM load_quoted_csv
)
SELECT target_table, file_name, line_no, if(id IS NULL, 'null_key', 'duplicate_key') AS reason,
       if(id IS NULL, NULL, first(file_name) OVER same_key) AS kept_file_name,
       if(id IS NULL, NULL, first(line_no) OVER same_key) AS kept_line_no
FROM keyed
WINDOW same_key AS (PARTITION BY target_table, id ORDER BY file_name, line_no)
QUALIFY id IS NULL OR row_number() OVER same_key > 1
