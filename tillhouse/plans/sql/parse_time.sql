-- uses: normalize_order_times
SELECT order_id, h.order_time, n.order_time AS parsed_time
FROM order_headers h JOIN normalize_order_times n USING (order_id)
