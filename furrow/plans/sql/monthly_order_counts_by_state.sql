--with-silver
x AS (SELECT 1)
SELECT a.state, CAST(year(o.created_on) AS INTEGER) AS order_year, CAST(month(o.created_on) AS INTEGER) AS order_month,
       count(*) AS total_orders
FROM silver_orders o JOIN silver_addresses a ON a.id = o.address_id GROUP BY ALL
