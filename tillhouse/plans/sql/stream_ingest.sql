-- uses: maintain_sales_fact
SELECT name AS product_name, sum(price) / count(price) AS average_price,
       sum(quantity)::BIGINT AS total_quantity_ordered
FROM maintain_sales_fact
GROUP BY ALL
