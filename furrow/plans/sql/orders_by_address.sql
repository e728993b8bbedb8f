--with-silver
x AS (SELECT 1)
SELECT a.addressline, count(DISTINCT o.id) AS total_orders
FROM silver_orders o JOIN silver_addresses a ON a.id = o.address_id GROUP BY a.addressline
