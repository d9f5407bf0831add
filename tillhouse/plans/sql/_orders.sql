-- uses: normalize_order_times, _seasons
SELECT order_id, order_date, order_time, season,
       year(order_date)::INT AS order_year,
       month(order_date)::INT AS order_month,
       (dayofweek(order_date) + 1)::INT AS day_of_week,
       hour(order_time::TIME)::INT AS order_hour,
       epoch(order_time::TIME)::INT AS second_no,
       coalesce(second_no BETWEEN 10 * 3600 AND 23 * 3600, false)::INT AS working_hours,
       if(order_hour IN (12, 13, 14), 'Lunch', if(order_hour IN (18, 19, 20), 'Dinner', 'Other'))
           AS time_period
FROM normalize_order_times
JOIN _seasons ON month(order_date) IS NOT DISTINCT FROM month_no
