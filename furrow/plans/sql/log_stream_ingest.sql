WITH files AS (
  SELECT path, string_split(regexp_replace(body, '\n(\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}↭)', chr(2) || '\1', 'g'), chr(2)) AS recs
  FROM landing_files WHERE starts_with(path, 'logs/')
), kept AS (
  SELECT path, list_filter(list_transform(recs, lambda r: regexp_replace(r, '[\r\n ]+$', '')), lambda r: r <> '') AS recs
  FROM files
), numbered AS (
  SELECT path AS log_file, CAST(generate_subscripts(recs, 1) AS INTEGER) AS record_no, unnest(recs) AS rec FROM kept
), parts AS (
  SELECT log_file, record_no, rec, string_split(rec, '↭') AS p FROM numbered
)
SELECT log_file, record_no, p[1] AS log_date, p[2] AS task_name, p[3] AS log_level,
       CASE WHEN len(p) >= 4 THEN array_to_string(p[4:], '↭') END AS log_message,
       try_strptime(p[1], '%d/%m/%Y %H:%M:%S') AS log_ts
FROM parts
