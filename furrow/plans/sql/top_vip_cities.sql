--with-silver
vip_city AS (
  SELECT a.city, count(DISTINCT c.id) AS total_vip_customers
  FROM silver_orders o JOIN silver_addresses a ON a.id = o.address_id
  JOIN silver_customers c ON o.customer_id = c.id
  WHERE c.status = 'VIP' GROUP BY a.city),
ranked AS (SELECT city, total_vip_customers,
  CAST(dense_rank() OVER (ORDER BY total_vip_customers DESC) AS INTEGER) AS rank FROM vip_city)
SELECT * FROM ranked WHERE rank <= 5
