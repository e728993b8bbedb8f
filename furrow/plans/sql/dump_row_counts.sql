WITH lines AS (
  SELECT split_part(substr(path, 6), '/', 1) AS table_name, regexp_extract(path, '[^/]*$') AS file_name,
         rtrim(unnest(string_split(body, chr(10))), chr(13)) AS line
  FROM landing_files WHERE starts_with(path, 'dump/')
)
SELECT table_name, file_name, count(*) AS row_count, CAST(max(len(string_split(line, chr(1)))) AS INTEGER) AS column_count
FROM lines WHERE line <> '' GROUP BY ROLLUP (table_name, file_name)
