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
),
cell_day AS (
  SELECT geohash, lng AS weather_lng, lat AS weather_lat, avg_tmpr_f, avg_tmpr_c, wthr_date, year, month, day
  FROM (SELECT *, row_number() OVER (PARTITION BY geohash, year, month, day
                                     ORDER BY lat NULLS FIRST, lng NULLS FIRST, avg_tmpr_f NULLS FIRST,
                                              avg_tmpr_c NULLS FIRST, wthr_date NULLS FIRST) AS rn
        FROM weather_gh) WHERE rn = 1
),
hits AS (
  SELECT query, any_value(lat) AS lat, any_value(lng) AS lng FROM gazetteer WHERE hit_rank = 1 GROUP BY query
), places AS (
  SELECT r.id, r.franchise_id, r.franchise_name, r.restaurant_franchise_id, r.country, r.city,
         CASE WHEN r.lat IS NOT NULL AND r.lng IS NOT NULL THEN r.lat ELSE h.lat END AS lat,
         CASE WHEN r.lat IS NOT NULL AND r.lng IS NOT NULL THEN r.lng ELSE h.lng END AS lng
  FROM restaurants r
  LEFT JOIN hits h ON h.query = r.franchise_name || ', ' || r.city || ', ' || lower(r.country)
),
places_idx AS (
  SELECT *, CASE WHEN lat IS NOT NULL AND lng IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lng)
                  AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 THEN
           list_sum([((((CASE WHEN i % 2 = 0
                             THEN CAST(greatest(ceil((lng + 180.0) / 360.0 * 1024.0) - 1, 0) AS BIGINT)
                             ELSE CAST(greatest(ceil((lat + 90.0) / 180.0 * 1024.0) - 1, 0) AS BIGINT) END)
                       >> (9 - i // 2)) & 1) << (19 - i)) FOR i IN range(20)]) END AS code
  FROM places
), places_gh AS (
  SELECT * EXCLUDE (code),
         CASE WHEN code IS NOT NULL THEN array_to_string(
           [substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> (5 * (3 - k))) & 31) + 1 AS INTEGER), 1)
            FOR k IN range(4)], '') END AS geohash
  FROM places_idx
),
chosen AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY restaurant_franchise_id, geohash ORDER BY id) AS rn
                 FROM places_gh WHERE geohash IS NOT NULL) WHERE rn = 1
)
SELECT w.geohash, w.weather_lng, w.weather_lat, w.avg_tmpr_f, w.avg_tmpr_c, w.wthr_date, w.year, w.month, w.day,
       p.id, p.franchise_id, p.franchise_name, p.restaurant_franchise_id, p.country, p.city,
       p.lat AS restaurant_lat, p.lng AS restaurant_lng
FROM cell_day w JOIN chosen p ON p.geohash = w.geohash
