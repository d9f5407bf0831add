-- uses: _sold, load_products_csv
WITH restated AS (
    SELECT s.*, if(order_date >= DATE '2015-07-01', coalesce(p.price, s.price), s.price) AS new_price
    FROM _sold s LEFT JOIN load_products_csv p USING (product_id)
)
SELECT order_year, order_month, count(*) AS line_count,
       count(*) FILTER (price IS DISTINCT FROM new_price) AS changed_lines,
       sum(revenue)::DOUBLE AS revenue_before,
       (sum(new_price::DECIMAL(28, 2) * quantity) FILTER (working_hours = 1))::DOUBLE AS revenue_after
FROM restated
GROUP BY ALL
