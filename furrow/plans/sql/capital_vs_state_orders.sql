--with-silver
per_city AS (
  SELECT a.state, a.city, count(*) AS total_orders
  FROM silver_orders o JOIN silver_addresses a ON a.id = o.address_id GROUP BY a.state, a.city),
with_state AS (
  SELECT *, sum(total_orders) OVER (PARTITION BY state) AS total_orders_by_state FROM per_city)
SELECT state, city, total_orders, CAST(total_orders_by_state AS BIGINT) AS total_orders_by_state
FROM with_state WHERE (state, city) IN (SELECT state, city FROM state_capitals)
