--with-silver
daily AS (
  SELECT a.city, o.delivered_on, count(*) AS daily_total_orders
  FROM silver_orders o JOIN silver_addresses a ON a.id = o.address_id GROUP BY ALL)
SELECT city, delivered_on, daily_total_orders, count(*) OVER (PARTITION BY city) AS total_orders,
       CAST(sum(daily_total_orders) OVER (PARTITION BY city) AS BIGINT) AS all_time_orders
FROM daily
