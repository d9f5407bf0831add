-- uses: price_quantity
SELECT *, avg(average_price) OVER () AS mean_average_price,
       avg(total_quantity_ordered) OVER () AS mean_total_quantity_ordered
FROM price_quantity
