-- uses: _sold
WITH points AS (
    SELECT size, order_year, order_month, product_id, price, sum(quantity) AS units
    FROM _sold
    WHERE order_date IS NOT NULL AND amount IS NOT NULL AND size IS NOT NULL
    GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY size, order_year, order_month ORDER BY price) AS by_price,
           row_number() OVER (PARTITION BY size, order_year, order_month ORDER BY units) AS by_units
    FROM points
), ranked AS (
    SELECT *, avg(by_price) OVER (PARTITION BY size, order_year, order_month, price) AS x,
           avg(by_units) OVER (PARTITION BY size, order_year, order_month, units) AS y
    FROM numbered
)
SELECT size, order_year, order_month, count(*) AS product_count,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x, y), NULL) AS rank_correlation
FROM ranked
GROUP BY ALL
