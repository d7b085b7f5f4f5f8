-- Mart rows by which feeds contributed.
SELECT total_flights IS NOT NULL AS has_flights, season IS NOT NULL AS has_weather,
    aircraft_present_count IS NOT NULL AS has_fleet, count(*) AS mart_rows, count(DISTINCT airport_code) AS airports
FROM ({daily_airport_conditions})
GROUP BY 1, 2, 3
