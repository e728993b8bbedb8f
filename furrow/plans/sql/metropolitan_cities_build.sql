--with-silver
x AS (SELECT 1)
SELECT city, state, metropolitan FROM metropolitan_cities
