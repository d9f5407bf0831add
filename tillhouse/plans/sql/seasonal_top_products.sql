-- uses: stream_seasonal_top_products
SELECT * EXCLUDE (sales_rank) FROM stream_seasonal_top_products
