WITH weather_idx AS (
  SELECT *, CASE WHEN lat IS NOT NULL AND lng IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lng)
                  AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 THEN
           list_sum([((((CASE WHEN i % 2 = 0
                             THEN CAST(greatest(ceil((lng + 180.0) / 360.0 * 1024.0) - 1, 0) AS BIGINT)
                             ELSE CAST(greatest(ceil((lat + 90.0) / 180.0 * 1024.0) - 1, 0) AS BIGINT) END)
                       >> (9 - i // 2)) & 1) << (19 - i)) FOR i IN range(20)]) END AS code
  FROM weather
), weather_gh AS (
  SELECT * EXCLUDE (code),
         CASE WHEN code IS NOT NULL THEN array_to_string(
           [substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> (5 * (3 - k))) & 31) + 1 AS INTEGER), 1)
            FOR k IN range(4)], '') END AS geohash
  FROM weather_idx
)
SELECT geohash, wthr_date, count(*) AS readings, avg(avg_tmpr_c) AS mean_tmpr_c,
       avg(avg_tmpr_f) AS mean_tmpr_f
FROM weather_gh WHERE geohash IS NOT NULL GROUP BY geohash, wthr_date
