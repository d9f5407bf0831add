-- uses: busiest_times
SELECT * FROM busiest_times
