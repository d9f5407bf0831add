-- uses: _screened_requests
WITH numbered AS (
    SELECT request_id, row_number() OVER (ORDER BY request_id) AS n,
           requested_at::DATE AS order_date, clock AS order_time
    FROM _screened_requests
    WHERE status = 'accepted'
)
SELECT request_id, status,
       n + (SELECT coalesce(max(order_id), 0) FROM order_headers) AS order_id,
       n + (SELECT coalesce(max(line_id), 0) FROM order_lines) AS line_id,
       order_date, order_time, product_id, quantity
FROM _screened_requests LEFT JOIN numbered USING (request_id)
