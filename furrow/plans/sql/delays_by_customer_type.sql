--with-silver
joined AS (
  SELECT c.type, o.delivered_on - CAST(o.created_on AS DATE) AS days
  FROM silver_orders o JOIN silver_customers c ON o.customer_id = c.id)
SELECT type, count(*) FILTER (WHERE days > 7) AS "7days_cnt", count(*) AS cnt,
       round(100.0 * count(*) FILTER (WHERE days > 7) / count(*), 2) AS perc
FROM joined GROUP BY type
