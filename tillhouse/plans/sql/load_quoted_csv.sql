WITH bytes AS (
    SELECT file_name, line_no,
           [('0x' || x)::INT FOR x IN regexp_extract_all(hex(line_bytes), '..')] AS codes,
           -- Windows-1252 for the bytes 0x80 to 0x9F; a question mark stands for an undefined one.
           '€?‚ƒ„…†‡ˆ‰Š‹Œ?Ž??‘’“”•–—˜™š›œ?žŸ' AS signs
    FROM product_types_csv
    WHERE line_no <> 1
), decoded AS (
    SELECT file_name, line_no, regexp_replace(array_to_string(
        [if(b BETWEEN 128 AND 159 AND signs[b - 127] <> '?', signs[b - 127], chr(b)) FOR b IN codes], ''
    ), '\r$', '') AS line
    FROM bytes
), fields AS (
    SELECT file_name, line_no,
           [nullif(nullif(if(x LIKE '"%"', replace(x[2:-2], '""', '"'), x), ''), '\N')
            FOR x IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS field
    FROM decoded
    WHERE line <> ''
)
SELECT file_name, line_no, field[1] AS product_type_id, field[2] AS name, field[3] AS category,
       field[4] AS ingredients
FROM fields
