--with-silver
x AS (SELECT 1)
SELECT * FROM silver_addresses
