-- uses: _sold, _screened_requests
SELECT 'stored_order' AS origin, order_hour, count(DISTINCT order_id) AS order_count,
       count(DISTINCT order_date) AS active_days, coalesce(sum(amount), 0)::DOUBLE AS order_value
FROM _sold
WHERE working_hours = 0 AND order_date IS NOT NULL AND order_time IS NOT NULL
GROUP BY order_hour
UNION ALL
SELECT 'declined_request', hour(requested_at)::INT, count(*), count(DISTINCT requested_at::DATE),
       coalesce(sum(price::DECIMAL(28, 2) * quantity), 0)::DOUBLE
FROM _screened_requests JOIN products USING (product_id)
WHERE status = 'outside_hours'
GROUP BY hour(requested_at)
