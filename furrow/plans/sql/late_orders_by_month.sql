WITH o AS (
  SELECT id, timezone('UTC', createdOn) AS created_on FROM store_orders
  WHERE id IS NOT NULL AND createdOn IS NOT NULL
), seen AS (
  SELECT *, max(created_on) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
  FROM o
), flagged AS (
  SELECT *, coalesce(created_on < latest_before - INTERVAL 7 DAY, false) AS late,
         CAST(latest_before AS DATE) - CAST(created_on AS DATE) AS lag
  FROM seen
)
SELECT CAST(year(created_on) AS INTEGER) AS order_year, CAST(month(created_on) AS INTEGER) AS order_month,
       count(*) AS orders, count(*) FILTER (WHERE late) AS late_orders,
       max(CASE WHEN late THEN lag END) AS max_late_days
FROM flagged GROUP BY ALL
