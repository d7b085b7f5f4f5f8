-- The twenty routes with the most staged flights.
SELECT CAST(row_number() OVER (ORDER BY total_flights DESC, origin_airport, dest_airport) AS INTEGER) AS route_rank,
    origin_airport, dest_airport, total_flights, cancelled_flights
FROM (
    SELECT origin_airport, dest_airport, count(*) AS total_flights, count(*) FILTER (WHERE is_cancelled) AS cancelled_flights
    FROM ({stage_flights})
    WHERE origin_airport IS NOT NULL AND dest_airport IS NOT NULL
    GROUP BY 1, 2
)
ORDER BY route_rank
LIMIT 20
