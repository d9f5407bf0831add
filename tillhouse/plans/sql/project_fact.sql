-- uses: build_sales_fact
SELECT * EXCLUDE (season, working_hours, has_keyword) FROM build_sales_fact
