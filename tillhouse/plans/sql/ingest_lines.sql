-- uses: normalize_order_times
WITH RECURSIVE screened AS (
    SELECT arrival_id, line_id, i.order_id, h.order_id IS NULL AS is_new,
           if(is_new, entered_at::DATE, order_date) AS day,
           if(is_new, strftime(entered_at, '%H:%M:%S'), order_time) AS clock,
           coalesce(clock BETWEEN '10:00:00' AND '23:00:00', false) AS in_hours,
           CASE WHEN line_id IS NULL OR i.order_id IS NULL THEN 'null_key'
                WHEN product_id IS NULL
                  OR product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product'
                WHEN line_id IN (SELECT line_id FROM order_lines) THEN 'duplicate_key' END AS failed
    FROM incoming_lines i LEFT JOIN normalize_order_times h ON i.order_id = h.order_id
), guesses AS (
    -- Each verdict depends only on earlier ones, so guessing again until nothing moves is exact.
    SELECT *, false AS accepted, false AS taken, true AS moved FROM screened
    UNION ALL
    SELECT * EXCLUDE (now_taken, now_accepted)
             REPLACE (now_accepted AS accepted, now_taken AS taken,
                      bool_or(now_accepted <> accepted) OVER () AS moved)
    FROM (
        SELECT *, count(*) FILTER (accepted) OVER same_id > 0 AS now_taken,
               failed IS NULL AND NOT now_taken
                   AND (in_hours OR count(*) FILTER (accepted) OVER same_order > 0) AS now_accepted
        FROM guesses
        WHERE moved
        WINDOW same_id AS (PARTITION BY line_id ORDER BY arrival_id
                           ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW),
               same_order AS (PARTITION BY order_id ORDER BY arrival_id
                              ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW)
    )
)
SELECT arrival_id, line_id, order_id,
       coalesce(failed, if(taken, 'duplicate_key', if(accepted, 'accepted', 'outside_hours')))
           AS status,
       accepted AND is_new AND row_number() OVER its_order = 1 AS created_header,
       if(accepted, first(day) OVER its_order, NULL) AS order_date,
       if(accepted, first(clock) OVER its_order, NULL) AS order_time
FROM guesses
WHERE NOT moved
WINDOW its_order AS (PARTITION BY order_id, accepted ORDER BY arrival_id)
