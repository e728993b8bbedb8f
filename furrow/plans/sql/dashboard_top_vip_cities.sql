--with-silver
vip_city AS (
  SELECT a.city, count(DISTINCT c.id) AS total_vip_customers
  FROM silver_orders o JOIN silver_addresses a ON a.id = o.address_id
  JOIN silver_customers c ON o.customer_id = c.id
  WHERE c.status = 'VIP' GROUP BY a.city)
SELECT city, total_vip_customers FROM vip_city
ORDER BY total_vip_customers DESC, CAST(city AS BLOB) ASC LIMIT 5
