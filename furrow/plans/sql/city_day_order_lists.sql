--with-silver
x AS (SELECT 1)
SELECT a.city, o.delivered_on, count(*) AS total_orders, list(o.id ORDER BY o.id) AS order_ids
FROM silver_orders o JOIN silver_addresses a ON a.id = o.address_id GROUP BY ALL
