--with-silver
x AS (SELECT 1)
SELECT c.id AS customer_id, count(*) AS total_order
FROM silver_orders o JOIN silver_customers c ON o.customer_id = c.id
WHERE c.type = 'Affiliate' GROUP BY c.id
