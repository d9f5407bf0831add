-- uses: _sold, _recipe_ingredients
WITH RECURSIVE sized AS (
    SELECT *, count(*) OVER (PARTITION BY product_type_id) AS n FROM _recipe_ingredients
), links AS (
    SELECT a.product_type_id AS one, b.product_type_id AS other
    FROM sized a JOIN sized b USING (ingredient)
    GROUP BY one, other, a.n, b.n
    HAVING 5 * count(*) >= 3 * (a.n + b.n - count(*))
), reach(product_type_id, reached) AS (
    SELECT product_type_id, product_type_id FROM product_types
    UNION
    SELECT product_type_id, other FROM reach JOIN links ON reached = one
), members AS (
    SELECT product_type_id, min(reached) AS family_id FROM reach GROUP BY ALL
)
SELECT product_type_id, family_id, count(*) OVER family AS family_size,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(sum(quantity)) OVER family, 0)::BIGINT AS family_units
FROM members LEFT JOIN _sold USING (product_type_id)
GROUP BY product_type_id, family_id
WINDOW family AS (PARTITION BY family_id)
