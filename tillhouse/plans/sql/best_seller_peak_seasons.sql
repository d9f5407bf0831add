-- uses: stream_seasonal_top_products
SELECT sales_rank, product_name, units, season AS peak_season, total_quantity_sold AS peak_units
FROM stream_seasonal_top_products JOIN _best_sellers USING (sales_rank)
QUALIFY row_number() OVER (PARTITION BY sales_rank ORDER BY peak_units DESC NULLS LAST, season) = 1
