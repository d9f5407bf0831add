-- uses: _sold
WITH months AS (
    SELECT order_year, order_month, nullif(sum(quantity), 0) AS total,
           coalesce(sum(quantity) FILTER (has_keyword = 1), 0) AS part, total - part AS rest
    FROM _sold
    GROUP BY order_year, order_month
)
-- Whole-number arithmetic, so that an exact half goes away from zero.
SELECT order_year, order_month,
       sign(part * total) * ((2000000 * abs(part) + abs(total)) // (2 * abs(total))) / 1e4 AS pct_with,
       sign(rest * total) * ((2000000 * abs(rest) + abs(total)) // (2 * abs(total))) / 1e4
           AS pct_without
FROM months
