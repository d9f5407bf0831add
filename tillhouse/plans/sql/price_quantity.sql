-- uses: _sold
SELECT name AS product_name, sum((100 * price)::BIGINT) / (100 * count(price)) AS average_price,
       sum(quantity)::BIGINT AS total_quantity_ordered
FROM _sold
GROUP BY ALL
