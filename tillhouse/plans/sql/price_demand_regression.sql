-- uses: _sold
WITH points AS (
    SELECT category, ln(price::DOUBLE) AS x, ln(sum(quantity)) AS y
    FROM _sold
    WHERE price > 0
    GROUP BY category, product_id, price
    HAVING sum(quantity) > 0
)
SELECT category, count(*) AS product_count,
       if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS elasticity,
       if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, regr_r2(y, x), NULL) AS r_squared
FROM points
GROUP BY category
