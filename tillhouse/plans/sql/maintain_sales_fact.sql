-- uses: build_sales_fact, ingest_lines
SELECT *, NULL::BIGINT AS arrival_id FROM build_sales_fact
UNION ALL
SELECT order_id, order_date, order_time, line_id, quantity, product_id, product_type_id, size, price,
       name, category, ingredients, season, 1, flagged, arrival_id
FROM ingest_lines
JOIN incoming_lines USING (arrival_id, line_id, order_id)
JOIN _menu USING (product_id)
JOIN _seasons ON month(order_date) IS NOT DISTINCT FROM month_no
WHERE status = 'accepted'
