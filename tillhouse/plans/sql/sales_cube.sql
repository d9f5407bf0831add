-- uses: _sold
SELECT grouping(category, size, season)::INT AS grouping_level, category, size, season,
       count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       sum(quantity)::BIGINT AS units, sum(amount)::DOUBLE AS sales_value
FROM _sold
GROUP BY CUBE (category, size, season)
HAVING count(*) > 0
