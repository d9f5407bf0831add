-- uses: _sold
SELECT category, order_year, order_month,
       row_number() OVER (
           PARTITION BY category, order_year, order_month ORDER BY sum(quantity) DESC, product_id
       )::INT AS sales_rank,
       product_id, sum(quantity)::BIGINT AS units
FROM _sold
WHERE category IS NOT NULL AND order_date IS NOT NULL AND quantity IS NOT NULL
GROUP BY category, order_year, order_month, product_id
QUALIFY sales_rank <= 5
