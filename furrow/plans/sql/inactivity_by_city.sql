--with-silver
weekly AS (
  SELECT c.id, c.status, a.city, a.state, date_trunc('week', CAST(o.created_on AS DATE)) AS week, count(*) AS n
  FROM silver_orders o JOIN silver_addresses a ON a.id = o.address_id
  JOIN silver_customers c ON o.customer_id = c.id GROUP BY ALL),
activity AS (SELECT city, state, id, max(n) < 5 AS flag FROM weekly GROUP BY city, state, id)
SELECT state, city, count(*) FILTER (WHERE NOT flag) AS total_inactive_customers,
       count(*) FILTER (WHERE flag) AS never_reached_customers, count(*) AS total_customers
FROM activity GROUP BY state, city
