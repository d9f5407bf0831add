WITH split AS (
    SELECT order_id, order_date,
           regexp_extract(order_time, '^[\s\v]*(\d\d?):(\d\d?):(\d\d?)[\s\v]*$', ['h', 'm', 's']) AS t
    FROM order_headers
)
SELECT order_id, order_date,
       CASE WHEN TRY_CAST(t.h AS INT) < 24 AND TRY_CAST(t.m AS INT) < 60 AND TRY_CAST(t.s AS INT) < 60
            THEN concat_ws(':', lpad(t.h, 2, '0'), lpad(t.m, 2, '0'), lpad(t.s, 2, '0'))
       END AS order_time
FROM split
