-- uses: load_csv
WITH numbered AS (
    SELECT *, line_id IS NOT NULL
              AND row_number() OVER (PARTITION BY line_id ORDER BY file_name, line_no) = 1 AS loaded
    FROM load_csv
)
SELECT file_name, count(*) AS data_lines, count(*) - count(line_id) AS null_keys,
       count(line_id) FILTER (NOT loaded) AS duplicate_keys, count(*) FILTER (loaded) AS loaded_lines,
       coalesce(sum(quantity) FILTER (loaded), 0)::BIGINT AS loaded_units
FROM numbered
GROUP BY file_name
