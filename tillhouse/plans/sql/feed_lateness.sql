WITH arrivals(feed, place, moment) AS (
    SELECT 'incoming_lines', arrival_id, epoch_us(entered_at) FROM incoming_lines
    UNION SELECT 'order_requests', request_id, epoch_us(requested_at) FROM order_requests
), lags AS (
    SELECT feed, (max(moment) OVER (PARTITION BY feed ORDER BY place) - moment) // 1000000 AS lag,
           count(*) OVER (PARTITION BY feed) AS feed_rows
    FROM arrivals
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY feed ORDER BY lag) AS no_later FROM lags
)
SELECT feed,
       CASE WHEN lag = 0 THEN 'none' WHEN lag <= 60 THEN 'minute' WHEN lag <= 3600 THEN 'hour'
            WHEN lag <= 24 * 3600 THEN 'day' WHEN lag <= 7 * 24 * 3600 THEN 'week'
            ELSE 'longer' END AS lag_band,
       count(*) AS row_count, max(lag) AS longest_lag_seconds,
       100 * max(no_later / feed_rows) AS cumulative_pct
FROM ranked
GROUP BY ALL
