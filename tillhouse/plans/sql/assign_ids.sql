-- uses: next_id
SELECT arrival_id, (FROM next_id) + row_number() OVER (ORDER BY arrival_id) - 1 AS line_id
FROM incoming_lines
