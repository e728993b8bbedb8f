SELECT table_name, total_rows, invalid_rows, invalid_rows > 0 AS has_invalid FROM (
SELECT 'customers' AS table_name, count(*) AS total_rows,
       count(*) FILTER (WHERE NOT coalesce(id IS NOT NULL AND CreatedOn IS NOT NULL
         AND coalesce(upper(substr(type, 1, 1)) || lower(substr(type, 2)), 'None') IN ('Affiliate', 'Individual')
         AND (CASE WHEN status = 'VIP' THEN status ELSE coalesce(upper(substr(status, 1, 1)) || lower(substr(status, 2)), 'None') END) IN ('Regular', 'VIP')
         AND timezone('UTC', CreatedOn) BETWEEN TIMESTAMP '2000-01-01' AND TIMESTAMP '2024-05-17', false)) AS invalid_rows
FROM customers
UNION ALL
SELECT 'products', count(*),
       count(*) FILTER (WHERE NOT coalesce(Codes IS NOT NULL AND Descriptions IS NOT NULL AND id IS NOT NULL
         AND price IS NOT NULL AND length(Codes) = 10 AND length(Descriptions) > 0 AND price > 0, false))
FROM products
UNION ALL
SELECT 'store_orders', count(*),
       count(*) FILTER (WHERE NOT coalesce(customerId IS NOT NULL AND createdOn IS NOT NULL AND addressId IS NOT NULL
         AND deliveryDate IS NOT NULL AND deliveredOn IS NOT NULL AND id IS NOT NULL
         AND timezone('UTC', createdOn) BETWEEN TIMESTAMP '2000-01-01' AND TIMESTAMP '2024-05-17'
         AND deliveryDate BETWEEN DATE '2000-01-01' AND DATE '2024-05-17'
         AND deliveredOn BETWEEN DATE '2000-01-01' AND DATE '2024-05-17'
         AND timezone('UTC', createdOn) <= CAST(deliveredOn AS TIMESTAMP), false))
FROM store_orders
UNION ALL
SELECT 'order_details', count(*),
       count(*) FILTER (WHERE NOT coalesce(OrderId IS NOT NULL AND ItemId IS NOT NULL AND Quantity > 0, false))
FROM order_details
UNION ALL
SELECT 'addresses', count(*),
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(addressline, '^\d+b?\s[A-Z0-9][a-z0-9'']*(?:\s[A-Z0-9][a-z0-9'']*)*$')
                  AND NOT regexp_full_match(addressline, '^\s*\d+(\s+\d+)*\s*$')
                  AND regexp_full_match(city, '^[A-Z][a-z]+(?:\s[A-Z][a-z]+)*$')
                  AND regexp_full_match(state, '^[A-Z][a-z]+(?:\s[A-Z][a-z]+)*$')
                  AND regexp_full_match(country, '^[A-Z][a-z]+(?:\s[A-Z][a-z]+)*$'), false))
FROM addresses
)
