--with-silver
x AS (SELECT 1)
SELECT type, status, count(*) AS total FROM silver_customers GROUP BY ROLLUP (type, status)
