SELECT id,
       trim(regexp_replace(addressline, '[^A-Za-z0-9'']+', ' ', 'g')) AS addressline,
       trim(regexp_replace(city, '[^A-Za-z0-9'']+', ' ', 'g')) AS city,
       trim(regexp_replace(state, '[^A-Za-z0-9'']+', ' ', 'g')) AS state,
       trim(regexp_replace(country, '[^A-Za-z0-9'']+', ' ', 'g')) AS country
FROM addresses
