--with-silver
lines AS (
  SELECT o.id AS order_id, o.created_on AS order_created_on, i.descriptions AS item_description,
         i.price AS item_price, od.quantity AS item_quantity, i.price * od.quantity AS total_item_price,
         o.customer_id, c.type AS customer_type, c.status AS customer_status,
         a.addressline AS delivery_addressline, a.city AS delivery_city, a.state AS delivery_state,
         a.country AS delivery_country, mc.city IS NOT NULL AS is_city_metropolitan,
         cap.city IS NOT NULL AS is_city_state_capital
  FROM silver_orders o JOIN silver_order_details od ON od.order_id = o.id
  JOIN silver_items i ON i.id = od.item_id JOIN silver_customers c ON c.id = o.customer_id
  JOIN silver_addresses a ON a.id = o.address_id
  LEFT JOIN metropolitan_cities mc ON mc.state = a.state AND mc.city = a.city
  LEFT JOIN state_capitals cap ON cap.state = a.state AND cap.city = a.city)
SELECT order_id, order_created_on, item_description, item_price, item_quantity, total_item_price,
       sum(total_item_price) OVER (PARTITION BY order_id) AS total_order_price, customer_id,
       customer_type, customer_status, delivery_addressline, delivery_city, delivery_state,
       delivery_country, is_city_metropolitan, is_city_state_capital
FROM lines
WHERE order_id = (SELECT min(order_id) FROM lines)
