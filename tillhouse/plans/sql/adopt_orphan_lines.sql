-- uses: ingest_lines, _menu, _seasons
SELECT order_id, order_date, order_time, l.line_id, quantity, product_id, product_type_id, size,
       price, name, category, ingredients, season, 1 AS working_hours,
       coalesce(flagged, 0) AS has_keyword
FROM order_lines l
JOIN (FROM ingest_lines WHERE created_header) USING (order_id)
LEFT JOIN _menu USING (product_id)
JOIN _seasons ON month(order_date) = month_no
