-- uses: load_order_lines_csv, _merged_headers
WITH merged AS (
    SELECT s.*,
           CASE WHEN e.line_id IS NULL THEN 'stored'
                WHEN (s.order_id, s.product_id, s.quantity)
                     IS NOT DISTINCT FROM (e.order_id, e.product_id, e.quantity) THEN 'skipped_same'
                ELSE 'skipped_conflict' END AS outcome
    FROM order_lines s LEFT JOIN load_order_lines_csv e ON s.line_id = e.line_id
    UNION ALL
    SELECT *, 'inserted' FROM load_order_lines_csv ANTI JOIN order_lines USING (line_id)
)
SELECT m.*, h.order_id IS NOT NULL AS has_header, h.order_date
FROM merged m LEFT JOIN _merged_headers h ON m.order_id = h.order_id
