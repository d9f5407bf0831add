-- uses: _sold
WITH months AS (
    SELECT category, order_year, order_month, 12 * order_year + order_month AS n,
           coalesce(sum(revenue), 0) AS earned
    FROM _sold
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT c.category, c.order_year, c.order_month, c.earned::DOUBLE AS revenue,
       100 * c.earned / nullif(sum(c.earned) OVER (PARTITION BY c.n), 0) AS pct_of_month,
       100 * (c.earned - m.earned) / nullif(m.earned, 0) AS month_growth_pct,
       100 * (c.earned - y.earned) / nullif(y.earned, 0) AS year_growth_pct
FROM months c
LEFT JOIN months m ON c.category IS NOT DISTINCT FROM m.category AND m.n = c.n - 1
LEFT JOIN months y ON c.category IS NOT DISTINCT FROM y.category AND y.n = c.n - 12
