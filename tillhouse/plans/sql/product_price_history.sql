WITH fields AS (
    SELECT *, [nullif(nullif(x, ''), '\N')
               FOR x IN string_split(regexp_replace(line_text, '\r$', ''), ',')] AS field
    FROM product_releases_csv
    WHERE valid_from IS NOT NULL AND line_no <> 1
), releases AS (
    SELECT valid_from, field[1] AS product_id,
           TRY_CAST(if(regexp_full_match(field[4], '[+-]?\d+(\.\d+)?'), field[4], NULL)
                    AS DECIMAL(12, 2)) AS price
    FROM fields
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY valid_from, product_id ORDER BY file_name, line_no) = 1
), changes AS (
    FROM releases
    WINDOW history AS (PARTITION BY product_id ORDER BY valid_from)
    QUALIFY row_number() OVER history = 1 OR price IS DISTINCT FROM lag(price) OVER history
), periods AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) - 1 AS valid_to
    FROM changes
), sold AS (
    FROM order_lines JOIN order_headers USING (order_id)
)
SELECT line_id, order_id, order_date, s.product_id, quantity, price, valid_from, valid_to,
       (price::DECIMAL(28, 2) * quantity)::DOUBLE AS amount
FROM sold s ASOF LEFT JOIN periods p ON s.product_id = p.product_id AND order_date >= valid_from
