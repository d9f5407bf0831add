-- uses: maintain_sales_fact
SELECT v.*, price, season, has_keyword
FROM ingest_lines v LEFT JOIN maintain_sales_fact USING (arrival_id)
