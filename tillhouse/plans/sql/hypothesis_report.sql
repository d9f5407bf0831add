-- uses: count_keyword_types, keyword_share_by_month, busiest_times, seasonal_top_products, price_quantity_correlation
WITH peak_hour AS (
    SELECT order_hour, time_period FROM busiest_times WHERE order_hour IS NOT NULL
    GROUP BY order_hour, time_period ORDER BY sum(order_count) DESC, order_hour LIMIT 1
), peak_season AS (
    SELECT * FROM seasonal_top_products WHERE total_quantity_sold IS NOT NULL
    ORDER BY total_quantity_sold DESC, product_name, season LIMIT 1
)
SELECT types_with_keyword,
       (SELECT max(pct_with) FROM keyword_share_by_month WHERE order_month IS NOT NULL) AS max_pct_with,
       (SELECT order_hour FROM peak_hour) AS busiest_hour,
       (SELECT time_period FROM peak_hour) AS busiest_period,
       (SELECT product_name FROM peak_season) AS top_product_name,
       (SELECT season FROM peak_season) AS top_season,
       (SELECT correlation_coefficient FROM price_quantity_correlation) AS correlation_coefficient
FROM count_keyword_types
