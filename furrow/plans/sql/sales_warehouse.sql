--with-silver
sold AS (
  SELECT CAST(date_trunc('month', o.created_on) AS DATE) AS order_month, a.state, c.type AS customer_type,
         c.status AS customer_status, o.id, o.customer_id, od.quantity, od.quantity * i.price AS amount
  FROM silver_orders o JOIN silver_order_details od ON od.order_id = o.id JOIN silver_items i ON i.id = od.item_id
  JOIN silver_customers c ON c.id = o.customer_id JOIN silver_addresses a ON a.id = o.address_id
)
SELECT order_month, state, customer_type, customer_status, count(DISTINCT id) AS orders,
       count(DISTINCT customer_id) AS customers, sum(quantity) AS units, sum(amount) AS revenue
FROM sold GROUP BY CUBE (order_month, state, customer_type, customer_status)
