WITH days AS (
  SELECT id, Codes, Descriptions, price, 1715904000000 AS version FROM products
  UNION ALL
  SELECT productId, Codes, Descriptions, price, 1715990400000 FROM master_data_day2 WHERE productId IS NOT NULL
), puts AS (
  SELECT id, 'catalog' AS family, 'code' AS qualifier, version, Codes AS value FROM days
  UNION ALL SELECT id, 'catalog', 'description', version, Descriptions FROM days
  UNION ALL SELECT id, 'sales', 'price', version, CAST(price AS VARCHAR) FROM days
)
SELECT CAST(id AS VARCHAR) AS row_key, family, qualifier, version, value FROM puts WHERE value IS NOT NULL
