-- uses: normalize_order_times, load_order_headers_csv
SELECT * FROM normalize_order_times
UNION ALL
SELECT * FROM load_order_headers_csv ANTI JOIN order_headers USING (order_id)
