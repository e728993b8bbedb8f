WITH hits AS (
  SELECT query, any_value(lat) AS lat, any_value(lng) AS lng FROM gazetteer WHERE hit_rank = 1 GROUP BY query
)
SELECT r.id,
       CASE WHEN r.lat IS NOT NULL AND r.lng IS NOT NULL THEN r.lat ELSE h.lat END AS lat,
       CASE WHEN r.lat IS NOT NULL AND r.lng IS NOT NULL THEN r.lng ELSE h.lng END AS lng
FROM restaurants r
LEFT JOIN hits h ON h.query = r.franchise_name || ', ' || r.city || ', ' || lower(r.country)
