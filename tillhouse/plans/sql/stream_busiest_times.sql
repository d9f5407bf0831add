-- uses: busiest_times
SELECT * EXCLUDE (distinct_orders) FROM busiest_times
