SELECT product_id, count(*) AS feed_lines, coalesce(sum(quantity), 0)::BIGINT AS units,
       min(entered_at) AS first_seen, max(entered_at) AS last_seen
FROM incoming_lines
WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products)
GROUP BY product_id
