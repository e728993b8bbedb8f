--with-silver
x AS (SELECT 1)
SELECT c.id AS customer_id, 5 * count(DISTINCT o.id) AS total_coupon_amount
FROM silver_orders o JOIN silver_addresses a ON a.id = o.address_id
JOIN silver_customers c ON o.customer_id = c.id
JOIN metropolitan_cities mc ON mc.city = a.city AND mc.state = a.state
WHERE c.status = 'VIP' GROUP BY c.id
