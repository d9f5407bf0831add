-- uses: _best_sellers
SELECT name AS product_name, season, sales_rank, sum(quantity)::BIGINT AS total_quantity_sold
FROM _sold JOIN _best_sellers USING (name)
GROUP BY ALL
