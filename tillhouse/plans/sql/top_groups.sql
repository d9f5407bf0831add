-- uses: _best_sellers
SELECT name, units AS total FROM _best_sellers
