--with-silver
x AS (SELECT 1)
SELECT o.delivered_on, count(*) AS total_orders, count(DISTINCT o.id) AS distinct_orders,
       CAST(sum(od.quantity * i.price) AS DECIMAL(38, 2)) AS revenue
FROM silver_orders o JOIN silver_order_details od ON od.order_id = o.id
JOIN silver_items i ON i.id = od.item_id GROUP BY o.delivered_on
