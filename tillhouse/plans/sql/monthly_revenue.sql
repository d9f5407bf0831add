-- uses: _sold
SELECT sum(revenue)::DOUBLE AS total_revenue FROM _sold WHERE (order_year, order_month) = (2015, 1)
