--with-silver
x AS (SELECT 1)
SELECT DISTINCT created_on, city, state, country, id, addressline, true AS is_processed,
       TIMESTAMP '2024-05-17 00:00:00' AS dlq_timestamp
FROM bronze_addresses WHERE NOT ok AND id NOT IN (SELECT id FROM repaired_addresses WHERE is_valid)
