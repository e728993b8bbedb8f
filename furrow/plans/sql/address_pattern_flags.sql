SELECT id,
       regexp_full_match(addressline, '^\d+b?\s[A-Z0-9][a-z0-9'']*(?:\s[A-Z0-9][a-z0-9'']*)*$') AS line_ok,
       regexp_full_match(city, '^[A-Z][a-z]+(?:\s[A-Z][a-z]+)*$') AS city_ok,
       regexp_full_match(state, '^[A-Z][a-z]+(?:\s[A-Z][a-z]+)*$') AS state_ok,
       regexp_full_match(country, '^[A-Z][a-z]+(?:\s[A-Z][a-z]+)*$') AS country_ok
FROM addresses
