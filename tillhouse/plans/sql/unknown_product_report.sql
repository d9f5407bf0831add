WITH mentions AS (
    SELECT product_id AS code, 'stored' AS origin FROM order_lines
    UNION ALL SELECT product_id, 'feed' FROM incoming_lines
    UNION ALL SELECT product_id, 'request' FROM (SELECT DISTINCT * FROM order_requests)
)
SELECT code AS product_id, count(*) FILTER (origin = 'stored') AS stored_lines,
       count(*) FILTER (origin = 'feed') AS feed_lines,
       count(*) FILTER (origin = 'request') AS requests,
       (SELECT min(p.product_id) FROM products p
        WHERE lower(trim(p.product_id, ' ')) = lower(trim(code, ' '))) AS suggested_product_id
FROM mentions
WHERE code IS NULL OR code NOT IN (SELECT product_id FROM products)
GROUP BY code
