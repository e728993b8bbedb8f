--with-silver
x AS (SELECT 1)
SELECT o.customer_id, c.type AS customer_type, count(*) AS total_orders, list(o.id ORDER BY o.id) AS order_ids,
       count(*) FILTER (WHERE o.delivered_on BETWEEN DATE '2022-01-01' AND DATE '2022-02-01') AS period_orders,
       coalesce(list(o.id ORDER BY o.id) FILTER (WHERE o.delivered_on BETWEEN DATE '2022-01-01' AND DATE '2022-02-01'), []) AS period_order_ids
FROM silver_orders o JOIN silver_customers c ON o.customer_id = c.id GROUP BY ALL
