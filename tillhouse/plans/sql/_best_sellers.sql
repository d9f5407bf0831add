-- uses: _sold
SELECT row_number() OVER (ORDER BY sum(quantity) DESC NULLS LAST, name NULLS LAST)::INT AS sales_rank,
       name, sum(quantity)::BIGINT AS units
FROM _sold
GROUP BY name
QUALIFY sales_rank <= 5
