-- uses: _plain_fields
WITH split AS (
    SELECT file_name, line_no, TRY_CAST(whole_number[1] AS BIGINT) AS order_id, field[2] AS day,
           regexp_extract(field[3], '^[\s\v]*(\d\d?):(\d\d?):(\d\d?)[\s\v]*$', ['h', 'm', 's']) AS t
    FROM _plain_fields
    WHERE target_table = 'order_headers'
)
SELECT order_id,
       TRY_CAST(if(regexp_full_match(day, '\d{4}-\d\d-\d\d') AND day > '0001', day, NULL) AS DATE)
           AS order_date,
       CASE WHEN TRY_CAST(t.h AS INT) < 24 AND TRY_CAST(t.m AS INT) < 60 AND TRY_CAST(t.s AS INT) < 60
            THEN concat_ws(':', lpad(t.h, 2, '0'), lpad(t.m, 2, '0'), lpad(t.s, 2, '0'))
       END AS order_time
FROM split
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_name, line_no) = 1
