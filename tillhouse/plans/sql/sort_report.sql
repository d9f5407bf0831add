-- uses: normalize_order_times
SELECT * FROM normalize_order_times ORDER BY order_date NULLS FIRST, order_time NULLS FIRST, order_id
