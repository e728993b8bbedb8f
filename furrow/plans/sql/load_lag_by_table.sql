WITH received AS (
  SELECT f.tablename, h.timestamp AS at, f.newest_data_at
  FROM table_files f JOIN table_history h ON f.tablename = h.tablename AND f.version = h.version
  WHERE f.newest_data_at <= h.timestamp
), newest AS (
  SELECT h.tablename, h.version, h.timestamp AS loaded_at, max(r.newest_data_at) AS newest_data_at
  FROM table_history h LEFT JOIN received r ON r.tablename = h.tablename AND r.at <= h.timestamp GROUP BY ALL
)
SELECT tablename, version, string_split(tablename, '.')[1] AS layer, loaded_at, newest_data_at,
       (epoch_us(loaded_at) - epoch_us(newest_data_at)) // 1000000 AS lag_seconds
FROM newest
