--with-silver
weekly AS (
  SELECT c.id, c.status, date_trunc('week', CAST(o.created_on AS DATE)) AS week, count(*) AS n
  FROM silver_orders o JOIN silver_addresses a ON a.id = o.address_id
  JOIN silver_customers c ON o.customer_id = c.id
  WHERE c.type = 'Affiliate' GROUP BY ALL)
SELECT id AS customer_id, status AS customer_status FROM weekly
GROUP BY id, status HAVING max(n) < 5
