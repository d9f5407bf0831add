-- uses: _sold
WITH combinations AS (
    SELECT string_agg(product_id, '|' ORDER BY product_id) AS combination
    FROM (SELECT DISTINCT order_id, product_id FROM _sold WHERE product_id IS NOT NULL)
    GROUP BY order_id
    HAVING count(*) >= 2
)
SELECT combination, count(*) AS order_estimate
FROM combinations
GROUP BY combination
HAVING 2000 * count(*) >= (SELECT count(*) FROM combinations)
