-- uses: ingest_lines
WITH batch AS (
    SELECT count(*) FILTER (status <> 'accepted') = 0 AS committed,
           count(*) FILTER (created_header) AS new_headers, count(*) AS new_lines
    FROM ingest_lines
), reasons(reason) AS (
    VALUES ('null_key'), ('unknown_product'), ('duplicate_key'), ('outside_hours')
)
SELECT reason, count(arrival_id) AS violations, min(arrival_id) AS first_arrival_id,
       (SELECT committed FROM batch) AS committed,
       (SELECT count(*) FROM order_headers) + (SELECT if(committed, new_headers, 0) FROM batch)
           AS stored_headers,
       (SELECT count(*) FROM order_lines) + (SELECT if(committed, new_lines, 0) FROM batch)
           AS stored_lines
FROM reasons LEFT JOIN ingest_lines ON status = reason
GROUP BY reason
