-- uses: _sold
WITH earnings AS (
    SELECT product_id, coalesce(sum(revenue), 0) AS earned
    FROM products LEFT JOIN _sold USING (product_id)
    GROUP BY product_id
), ranked AS (
    SELECT *, row_number() OVER best_first AS revenue_rank,
           100 * (sum(earned) OVER best_first - earned) AS ahead,
           sum(greatest(earned, 0)) OVER () AS total
    FROM earnings
    WINDOW best_first AS (ORDER BY earned DESC, product_id)
)
SELECT product_id, earned::DOUBLE AS revenue, revenue_rank,
       if(earned > 0, ahead / total, NULL) AS pct_before,
       CASE WHEN earned <= 0 THEN 'none' WHEN ahead < 80 * total THEN 'A'
            WHEN ahead < 95 * total THEN 'B' ELSE 'C' END AS revenue_class
FROM ranked
