--with-silver
joined AS (
  SELECT CASE WHEN mc.city IS NOT NULL THEN 'Metropolitan' ELSE 'Regional' END AS order_type,
         o.delivered_on - CAST(o.created_on AS DATE) AS days
  FROM silver_orders o JOIN silver_addresses a ON a.id = o.address_id
  LEFT JOIN metropolitan_cities mc ON mc.state = a.state AND mc.city = a.city)
SELECT order_type, count(*) FILTER (WHERE days > 7) AS total_delayed_orders, count(*) AS total_orders,
       round(100.0 * count(*) FILTER (WHERE days > 7) / count(*), 2) AS delayed_percentage
FROM joined GROUP BY order_type
