WITH gaps AS (
    SELECT lag(order_id) OVER (ORDER BY order_id) + 1 AS gap_start, order_id - 1 AS gap_end
    FROM order_headers
    QUALIFY gap_start <= gap_end
)
SELECT gap_start, gap_end, gap_end - gap_start + 1 AS missing_ids, count(line_id) AS orphan_lines,
       count(DISTINCT order_id) AS orphan_orders
FROM gaps LEFT JOIN order_lines ON order_id BETWEEN gap_start AND gap_end
GROUP BY ALL
