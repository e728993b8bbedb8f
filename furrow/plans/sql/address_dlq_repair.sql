--with-silver
x AS (SELECT 1)
SELECT created_on, city, state, country, id, addressline, is_valid FROM repaired_addresses
