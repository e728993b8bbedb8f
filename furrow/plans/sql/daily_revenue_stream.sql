--with-silver
x AS (SELECT 1)
SELECT o.delivered_on, CAST(sum(d.Quantity * i.price) AS DECIMAL(38, 2)) AS revenue
FROM order_details d JOIN silver_orders o ON d.OrderId = o.id JOIN silver_items i ON d.ItemId = i.id
GROUP BY o.delivered_on
