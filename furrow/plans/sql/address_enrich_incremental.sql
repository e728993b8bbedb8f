--with-silver
hits AS (
  SELECT query, any_value(lat) AS lat, any_value(lng) AS lng, any_value(postal_code) AS postal_code, any_value(county) AS county, any_value(neighborhood) AS neighborhood, any_value(completed_address) AS completed_address
  FROM gazetteer WHERE hit_rank = 1 GROUP BY query
),
addr AS (SELECT DISTINCT addressline, country, state, city FROM silver_addresses),
queries AS (
  SELECT *, addressline || ', ' || city || ', ' || state || ', ' || country AS full_address,
         replace(addressline, 'Us 101', 'US Highway 101') AS line
  FROM addr
),
answers AS (
  SELECT q.*, h1.query IS NOT NULL AS h1_found, h1.lat AS h1_lat, h1.lng AS h1_lng, h1.postal_code AS h1_postal_code, h1.county AS h1_county, h1.neighborhood AS h1_neighborhood, h1.completed_address AS h1_completed_address,
         h2.lat AS h2_lat, h2.lng AS h2_lng, h2.postal_code AS h2_postal_code, h2.county AS h2_county, h2.neighborhood AS h2_neighborhood, h2.completed_address AS h2_completed_address
  FROM queries q
  LEFT JOIN hits h1 ON h1.query = q.line || ', ' || q.city || ', ' || q.state || ', ' || q.country
  LEFT JOIN hits h2 ON h2.query = q.line || ', ' || q.city || ' city, ' || q.state || ' state, United States'
),
scored AS (
  SELECT *, h1_found AND coalesce(levenshtein(array_to_string(list_transform(list_filter(regexp_split_to_array(line, '\s+'), lambda t: t <> ''), lambda t: CASE WHEN suffix(t, ',') THEN coalesce(CASE replace(t, ',', '') WHEN 'North' THEN 'N' WHEN 'South' THEN 'S' WHEN 'West' THEN 'W' WHEN 'East' THEN 'E' WHEN 'Northwest' THEN 'NW' WHEN 'Northeast' THEN 'NE' WHEN 'Southwest' THEN 'SW' WHEN 'Southeast' THEN 'SE' WHEN 'Avenue' THEN 'Ave' WHEN 'Street' THEN 'St' WHEN 'Road' THEN 'Rd' WHEN 'Drive' THEN 'Dr' WHEN 'Place' THEN 'Pl' WHEN 'Lane' THEN 'Ln' WHEN 'Way' THEN 'Way' WHEN 'Boulevard' THEN 'Blvd' WHEN 'Court' THEN 'Ct' WHEN 'Highway' THEN 'Hwy' WHEN 'Parkway' THEN 'Pkwy' END, replace(t, ',', '')) || ',' ELSE coalesce(CASE t WHEN 'North' THEN 'N' WHEN 'South' THEN 'S' WHEN 'West' THEN 'W' WHEN 'East' THEN 'E' WHEN 'Northwest' THEN 'NW' WHEN 'Northeast' THEN 'NE' WHEN 'Southwest' THEN 'SW' WHEN 'Southeast' THEN 'SE' WHEN 'Avenue' THEN 'Ave' WHEN 'Street' THEN 'St' WHEN 'Road' THEN 'Rd' WHEN 'Drive' THEN 'Dr' WHEN 'Place' THEN 'Pl' WHEN 'Lane' THEN 'Ln' WHEN 'Way' THEN 'Way' WHEN 'Boulevard' THEN 'Blvd' WHEN 'Court' THEN 'Ct' WHEN 'Highway' THEN 'Hwy' WHEN 'Parkway' THEN 'Pkwy' END, t) END), ' '), array_to_string(list_transform(list_filter(regexp_split_to_array(split_part(h1_completed_address, ', ', 1), '\s+'), lambda t: t <> ''), lambda t: CASE WHEN suffix(t, ',') THEN coalesce(CASE replace(t, ',', '') WHEN 'North' THEN 'N' WHEN 'South' THEN 'S' WHEN 'West' THEN 'W' WHEN 'East' THEN 'E' WHEN 'Northwest' THEN 'NW' WHEN 'Northeast' THEN 'NE' WHEN 'Southwest' THEN 'SW' WHEN 'Southeast' THEN 'SE' WHEN 'Avenue' THEN 'Ave' WHEN 'Street' THEN 'St' WHEN 'Road' THEN 'Rd' WHEN 'Drive' THEN 'Dr' WHEN 'Place' THEN 'Pl' WHEN 'Lane' THEN 'Ln' WHEN 'Way' THEN 'Way' WHEN 'Boulevard' THEN 'Blvd' WHEN 'Court' THEN 'Ct' WHEN 'Highway' THEN 'Hwy' WHEN 'Parkway' THEN 'Pkwy' END, replace(t, ',', '')) || ',' ELSE coalesce(CASE t WHEN 'North' THEN 'N' WHEN 'South' THEN 'S' WHEN 'West' THEN 'W' WHEN 'East' THEN 'E' WHEN 'Northwest' THEN 'NW' WHEN 'Northeast' THEN 'NE' WHEN 'Southwest' THEN 'SW' WHEN 'Southeast' THEN 'SE' WHEN 'Avenue' THEN 'Ave' WHEN 'Street' THEN 'St' WHEN 'Road' THEN 'Rd' WHEN 'Drive' THEN 'Dr' WHEN 'Place' THEN 'Pl' WHEN 'Lane' THEN 'Ln' WHEN 'Way' THEN 'Way' WHEN 'Boulevard' THEN 'Blvd' WHEN 'Court' THEN 'Ct' WHEN 'Highway' THEN 'Hwy' WHEN 'Parkway' THEN 'Pkwy' END, t) END), ' ')) <= 10, true) AS keep_first FROM answers
),
geocoded AS (
  SELECT addressline, country, state, city, full_address,
         CASE WHEN keep_first THEN h1_lat ELSE h2_lat END AS lat, CASE WHEN keep_first THEN h1_lng ELSE h2_lng END AS lng, CASE WHEN keep_first THEN h1_postal_code ELSE h2_postal_code END AS postal_code, CASE WHEN keep_first THEN h1_county ELSE h2_county END AS county, CASE WHEN keep_first THEN h1_neighborhood ELSE h2_neighborhood END AS neighborhood, CASE WHEN keep_first THEN h1_completed_address ELSE h2_completed_address END AS completed_address,
         NOT keep_first AS used_fallback
  FROM scored
),
located AS (
  SELECT * FROM geocoded WHERE lat IS NOT NULL AND lng IS NOT NULL AND completed_address IS NOT NULL
),
entry AS (
  SELECT addressline, country, state, city, min(year(created_on)) AS run
  FROM silver_addresses GROUP BY ALL
),
enriched AS (
  SELECT row_number() OVER (ORDER BY (SELECT e.run FROM entry e WHERE e.addressline = located.addressline
                                        AND e.country = located.country AND e.state = located.state
                                        AND e.city = located.city) NULLS LAST,
                                     CAST(full_address AS BLOB), CAST(addressline AS BLOB), CAST(country AS BLOB),
                                     CAST(state AS BLOB), CAST(city AS BLOB)) AS id,
         addressline, country, state, city, full_address, completed_address, lat, lng, postal_code, county, neighborhood
  FROM located
)
SELECT * FROM enriched
