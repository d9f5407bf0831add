-- uses: _menu
SELECT line_id, product_type_id, coalesce(flagged, 0) AS has_keyword
FROM order_lines LEFT JOIN _menu USING (product_id)
