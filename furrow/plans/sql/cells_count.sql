WITH lines AS (
  SELECT unnest(string_split(body, chr(10))) AS line FROM landing_files WHERE starts_with(path, 'cells/')
), cells AS (
  SELECT string_split(rtrim(line, chr(13)), chr(9)) AS f FROM lines WHERE rtrim(line, chr(13)) <> ''
), typed AS (
  SELECT f[1] AS row_key, f[2] AS col, TRY_CAST(f[3] AS BIGINT) AS version, array_to_string(f[4:], chr(9)) AS value
  FROM cells
), latest AS (
  SELECT row_key, col, arg_max(value, (version, CAST(value AS BLOB))) AS value FROM typed GROUP BY row_key, col
)
SELECT count(DISTINCT row_key) AS row_count FROM latest WHERE value = 'Spark'
