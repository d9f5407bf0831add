-- uses: _sold
WITH used AS (
    SELECT name, season FROM _sold WHERE name IS NOT NULL AND order_date IS NOT NULL
), cells AS (
    SELECT name, count(*) AS line_count, unnest((SELECT list(DISTINCT season) FROM used)) AS season
    FROM used
    GROUP BY name
), compared AS (
    SELECT name, line_count, season, in_season, coalesce(seen, 0) AS observed,
           line_count * in_season / (SELECT count(*) FROM used) AS expected
    FROM cells
    JOIN (SELECT season, count(*) AS in_season FROM used GROUP BY ALL) USING (season)
    LEFT JOIN (SELECT name, season, count(*) AS seen FROM used GROUP BY ALL) USING (name, season)
)
SELECT name AS product_name, line_count, sum((observed - expected) ** 2 / expected) AS chi_square,
       first(season ORDER BY observed / in_season DESC, season) AS peak_season,
       max(observed / expected) AS peak_index, chi_square > 7.815 AS seasonal
FROM compared
GROUP BY name, line_count
