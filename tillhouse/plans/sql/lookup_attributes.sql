-- uses: normalize_order_times, _menu
SELECT * EXCLUDE (entered_at, flagged)
FROM incoming_lines LEFT JOIN normalize_order_times USING (order_id) LEFT JOIN _menu USING (product_id)
