SELECT Codes AS codes, Descriptions AS descriptions, id, price,
       coalesce(Codes IS NOT NULL AND Descriptions IS NOT NULL AND id IS NOT NULL AND price IS NOT NULL
                AND length(Codes) = 10 AND length(Descriptions) > 0 AND price > 0, false) AS is_valid
FROM products
