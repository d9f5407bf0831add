-- uses: _sold
SELECT count(DISTINCT product_type_id) FILTER (has_keyword = 1) AS types_with_keyword FROM _sold
