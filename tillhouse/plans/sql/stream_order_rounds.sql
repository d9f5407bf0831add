WITH firsts AS (
    SELECT * FROM incoming_lines
    WHERE line_id IS NOT NULL AND order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY arrival_id) = 1
), paused AS (
    SELECT *, entered_at - INTERVAL 10 MINUTE
              > lag(entered_at) OVER (PARTITION BY order_id ORDER BY entered_at) AS after_pause
    FROM firsts
), counted AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY order_id ORDER BY entered_at) AS pauses
    FROM paused
)
SELECT order_id, min(entered_at) AS round_start, max(entered_at) AS round_end,
       count(*) AS line_count, sum(quantity)::BIGINT AS units
FROM counted
GROUP BY order_id, pauses
