WITH cells AS (
  SELECT id, lat, lng,
         CAST(greatest(ceil((lng + 180.0) / 360.0 * 1024.0) - 1, 0) AS BIGINT) AS xi,
         CAST(greatest(ceil((lat + 90.0) / 180.0 * 1024.0) - 1, 0) AS BIGINT) AS yi
  FROM restaurants
  WHERE lat IS NOT NULL AND lng IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lng)
    AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
), codes AS (
  SELECT id, list_sum([(((CASE WHEN i % 2 = 0 THEN xi ELSE yi END) >> (9 - i // 2)) & 1) << (19 - i)
                       FOR i IN range(20)]) AS code
  FROM cells
)
SELECT r.id,
       CASE WHEN c.code IS NOT NULL THEN
         array_to_string([substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((c.code >> (5 * (3 - k))) & 31) + 1 AS INTEGER), 1)
                          FOR k IN range(4)], '') END AS geohash
FROM restaurants r LEFT JOIN codes c ON c.id = r.id
