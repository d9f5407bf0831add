-- uses: _best_sellers
SELECT line_id, order_date, name, quantity FROM _sold SEMI JOIN _best_sellers USING (name)
