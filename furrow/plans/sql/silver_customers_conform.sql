--with-silver
x AS (SELECT 1)
SELECT id, type, status, created_on,
       coalesce(id IS NOT NULL AND created_on IS NOT NULL AND type IN ('Affiliate', 'Individual')
                AND status IN ('Regular', 'VIP')
                AND created_on BETWEEN TIMESTAMP '2000-01-01 00:00:00' AND TIMESTAMP '2024-05-17 00:00:00', false) AS is_valid
FROM silver_customers
