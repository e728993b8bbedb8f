--with-silver
weekly AS (
  SELECT c.id, c.status, a.city, a.state, date_trunc('week', CAST(o.created_on AS DATE)) AS week, count(*) AS n
  FROM silver_orders o JOIN silver_addresses a ON a.id = o.address_id
  JOIN silver_customers c ON o.customer_id = c.id GROUP BY ALL)
SELECT city, state, id AS customer_id, max(n) < 5 AS reached_at_least_5_orders_all_weeks
FROM weekly GROUP BY city, state, id
