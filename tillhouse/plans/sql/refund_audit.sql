-- uses: _sold
SELECT order_id, product_id, order_date,
       coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS sold_units,
       (-sum(quantity) FILTER (quantity < 0))::BIGINT AS returned_units,
       (-sum(amount) FILTER (quantity < 0))::DOUBLE AS returned_value,
       CASE sign(sum(quantity)) WHEN 1 THEN 'partial' WHEN 0 THEN 'voided' ELSE 'unbacked' END
           AS verdict
FROM _sold
GROUP BY order_id, product_id, order_date
HAVING min(quantity) < 0
