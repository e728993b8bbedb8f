--with-silver
promised AS (
  SELECT a.state, CAST(date_trunc('month', o.deliveryDate) AS DATE) AS promised_month, o.deliveredOn - o.deliveryDate AS days
  FROM store_orders o LEFT JOIN silver_addresses a ON a.id = o.addressId
  WHERE o.deliveryDate BETWEEN DATE '2000-01-01' AND DATE '2024-05-16'
)
SELECT state, promised_month, count(*) AS promised_orders, count(*) FILTER (WHERE days <= 0) AS on_time,
       count(*) FILTER (WHERE days > 0) AS late, count(*) FILTER (WHERE days IS NULL) AS overdue,
       count(*) FILTER (WHERE days <= 0) / count(*) AS on_time_share, avg(days) FILTER (WHERE days > 0) AS avg_days_late
FROM promised GROUP BY ALL
