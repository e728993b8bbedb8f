-- Silver layer of a first load, stated in DuckDB SQL over the snapshot tables.
-- Queries that start with the line "--with-silver" continue this WITH list.
WITH
silver_customers AS (
  SELECT id,
         coalesce(upper(substr(type, 1, 1)) || lower(substr(type, 2)), 'None') AS type,
         CASE WHEN status = 'VIP' THEN status
              ELSE coalesce(upper(substr(status, 1, 1)) || lower(substr(status, 2)), 'None') END AS status,
         timezone('UTC', CreatedOn) AS created_on
  FROM customers
),
silver_orders AS (
  SELECT DISTINCT customerId AS customer_id, timezone('UTC', createdOn) AS created_on,
         addressId AS address_id, deliveryDate AS delivery_date, deliveredOn AS delivered_on, id
  FROM store_orders
  WHERE customerId IS NOT NULL AND createdOn IS NOT NULL AND addressId IS NOT NULL
    AND deliveryDate IS NOT NULL AND deliveredOn IS NOT NULL AND id IS NOT NULL
    AND timezone('UTC', createdOn) BETWEEN TIMESTAMP '2000-01-01 00:00:00' AND TIMESTAMP '2024-05-17 00:00:00'
    AND deliveryDate BETWEEN DATE '2000-01-01' AND DATE '2024-05-17'
    AND deliveredOn BETWEEN DATE '2000-01-01' AND DATE '2024-05-17'
    AND timezone('UTC', createdOn) <= CAST(deliveredOn AS TIMESTAMP)
),
silver_order_details AS (
  SELECT OrderId AS order_id, ItemId AS item_id, sum(Quantity) AS quantity
  FROM order_details GROUP BY OrderId, ItemId
),
silver_items AS (
  SELECT DISTINCT Codes AS codes, Descriptions AS descriptions, id, price FROM products
),
bronze_addresses AS (
  SELECT timezone('UTC', createdOn) AS created_on, city, state, country, id, addressline,
         coalesce(regexp_full_match(addressline, '^\d+b?\s[A-Z0-9][a-z0-9'']*(?:\s[A-Z0-9][a-z0-9'']*)*$')
                  AND NOT regexp_full_match(addressline, '^\s*\d+(\s+\d+)*\s*$')
                  AND regexp_full_match(city, '^[A-Z][a-z]+(?:\s[A-Z][a-z]+)*$')
                  AND regexp_full_match(state, '^[A-Z][a-z]+(?:\s[A-Z][a-z]+)*$')
                  AND regexp_full_match(country, '^[A-Z][a-z]+(?:\s[A-Z][a-z]+)*$'), false) AS ok
  FROM addresses
),
repaired_text AS (
  SELECT created_on, id,
         array_to_string(list_transform(string_split(trim(regexp_replace(city, '[^A-Za-z0-9'']+', ' ', 'g')), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS city,
         array_to_string(list_transform(string_split(trim(regexp_replace(state, '[^A-Za-z0-9'']+', ' ', 'g')), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS state,
         array_to_string(list_transform(string_split(trim(regexp_replace(country, '[^A-Za-z0-9'']+', ' ', 'g')), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS country,
         array_to_string(list_transform(string_split(trim(regexp_replace(addressline, '[^A-Za-z0-9'']+', ' ', 'g')), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS addressline
  FROM bronze_addresses WHERE NOT ok
),
repaired_addresses AS (
  SELECT created_on, city, state, CASE WHEN country = 'Us' THEN 'US' ELSE country END AS country, id, addressline,
         coalesce(regexp_full_match(addressline, '^\d+b?\s[A-Z0-9][a-z0-9'']*(?:\s[A-Z0-9][a-z0-9'']*)*$')
                  AND NOT regexp_full_match(addressline, '^\s*\d+(\s+\d+)*\s*$')
                  AND regexp_full_match(city, '^[A-Z][a-z]+(?:\s[A-Z][a-z]+)*$')
                  AND regexp_full_match(state, '^[A-Z][a-z]+(?:\s[A-Z][a-z]+)*$')
                  AND (CASE WHEN country = 'Us' THEN 'US' ELSE country END) = 'US', false) AS is_valid
  FROM repaired_text
),
silver_addresses AS (
  SELECT created_on, city, state, country, id, addressline FROM bronze_addresses WHERE ok
  UNION
  SELECT created_on, city, state, country, id, addressline FROM repaired_addresses WHERE is_valid
),
metropolitan_cities AS (
  SELECT replace(trim(regexp_replace(sa.city, 'consolidated|metropolitan|government|\(balance\)|unified|County|metro', '', 'g')),
                 'Urban Honolulu', 'Honolulu') AS city,
         sg.state, sa.metropolitan
  FROM statistical_areas sa JOIN state_geocodes sg ON sa.state_code = sg.state_code AND sg.state_code <> 0
  WHERE sa.statistical_category = 'Metropolitan Statistical Area'
),
state_capitals AS (
  SELECT c.city, c.state FROM (
    SELECT unnest(from_json(body, '[{"city":"VARCHAR","state":"VARCHAR"}]')) AS c
    FROM landing_files WHERE path = 'lookups/state_capital_cities.json')
)
