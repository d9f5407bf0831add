SELECT DISTINCT *, strftime(requested_at, '%H:%M:%S') AS clock,
       CASE WHEN product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products)
                THEN 'unknown_product'
            WHEN clock NOT BETWEEN '10:00:00' AND '23:00:00' THEN 'outside_hours'
            ELSE 'accepted' END AS status
FROM order_requests
