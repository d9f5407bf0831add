-- uses: _sold
SELECT order_date, product_id, sum(quantity)::BIGINT AS units FROM _sold GROUP BY ALL
