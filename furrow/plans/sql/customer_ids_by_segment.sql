--with-silver
x AS (SELECT 1)
SELECT type, status, list_sort(list(DISTINCT id)) AS ids FROM silver_customers
WHERE id IS NOT NULL GROUP BY type, status
