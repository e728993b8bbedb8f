--with-silver
daily AS (
  SELECT a.state, a.city, CAST(o.created_on AS DATE) AS d,
         sum(o.delivered_on - CAST(o.created_on AS DATE)) AS days, count(*) AS n
  FROM silver_orders o JOIN silver_addresses a ON a.id = o.address_id GROUP BY ALL)
SELECT state, city, round(sum(days) / sum(n), 2) AS avg_delivery_day,
       round(avg(n), 2) AS avg_orders_per_day
FROM daily GROUP BY state, city
