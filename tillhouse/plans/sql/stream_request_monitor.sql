-- uses: _screened_requests
SELECT time_bucket(INTERVAL 15 MINUTE, requested_at) - to_minutes(back) AS window_start,
       count(*) AS requests, count(*) FILTER (status = 'unknown_product') AS unknown_products,
       count(*) FILTER (status = 'outside_hours') AS outside_hours,
       count(*) FILTER (status = 'accepted') AS accepted,
       coalesce(sum(quantity) FILTER (status = 'accepted'), 0)::BIGINT AS accepted_units
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM _screened_requests)
GROUP BY ALL
