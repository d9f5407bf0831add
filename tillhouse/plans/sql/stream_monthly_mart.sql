-- uses: keyword_share_by_month
SELECT s.order_year, s.order_month, count(*) AS line_count, sum(quantity)::BIGINT AS units,
       sum(revenue)::DOUBLE AS total_revenue, pct_with
FROM _sold s
JOIN keyword_share_by_month k
  ON s.order_year IS NOT DISTINCT FROM k.order_year AND s.order_month IS NOT DISTINCT FROM k.order_month
GROUP BY ALL
