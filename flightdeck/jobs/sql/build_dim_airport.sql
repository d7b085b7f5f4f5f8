-- The airport dimension: the airport list as is.
SELECT airport_code, airport_name, city, state, country, timezone FROM airports
