SELECT DISTINCT * FROM store_orders
