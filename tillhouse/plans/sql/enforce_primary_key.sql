SELECT arrival_id, line_id,
       CASE WHEN line_id IS NULL THEN 'null_key' WHEN row_number() OVER same_key = 1 THEN 'kept'
            ELSE 'duplicate_key' END AS status,
       if(line_id IS NULL, NULL, first(arrival_id) OVER same_key) AS kept_arrival_id,
       line_id IS NOT NULL AND (order_id, product_id, quantity)
           IS DISTINCT FROM first((order_id, product_id, quantity)) OVER same_key AS conflicting
FROM incoming_lines
WINDOW same_key AS (PARTITION BY line_id ORDER BY arrival_id)
