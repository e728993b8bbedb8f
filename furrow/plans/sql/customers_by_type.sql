--with-silver
x AS (SELECT 1)
SELECT coalesce(type, 'Total') AS type,
       count(*) FILTER (WHERE status = 'Regular') AS Regulars,
       count(*) FILTER (WHERE status = 'VIP') AS Vips,
       count(id) AS Total
FROM silver_customers GROUP BY ROLLUP (type)
