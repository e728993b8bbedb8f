WITH lines AS (
  SELECT rtrim(unnest(string_split(body, chr(10))), chr(13)) AS line
  FROM landing_files WHERE starts_with(path, 'dump/customers/')
), f AS (SELECT string_split(line, chr(1)) AS v FROM lines WHERE line <> '')
SELECT nullif(v[1], 'null') AS customerNumber, nullif(v[2], 'null') AS customerName,
       nullif(v[3], 'null') AS contactLastName, nullif(v[4], 'null') AS contactFirstName,
       nullif(v[5], 'null') AS phone, nullif(v[6], 'null') AS addressLine1,
       nullif(v[7], 'null') AS addressLine2, nullif(v[8], 'null') AS city, nullif(v[9], 'null') AS state,
       nullif(v[10], 'null') AS postalCode, nullif(v[11], 'null') AS country,
       nullif(v[12], 'null') AS salesRepEmployeeNumber, nullif(v[13], 'null') AS creditLimit
FROM f
