WITH lines AS (
  SELECT unnest(string_split(body, chr(10))) AS line FROM landing_files WHERE starts_with(path, 'cells/')
), cells AS (
  SELECT string_split(rtrim(line, chr(13)), chr(9)) AS f FROM lines WHERE rtrim(line, chr(13)) <> ''
), typed AS (
  SELECT f[1] AS row_key, split_part(f[2], ':', 1) AS family,
         CASE WHEN position(':' IN f[2]) > 0 THEN substr(f[2], position(':' IN f[2]) + 1) ELSE '' END AS qualifier,
         TRY_CAST(f[3] AS BIGINT) AS version, array_to_string(f[4:], chr(9)) AS value
  FROM cells
)
SELECT * FROM typed
