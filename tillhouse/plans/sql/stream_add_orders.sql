-- uses: add_orders
SELECT * FROM add_orders
