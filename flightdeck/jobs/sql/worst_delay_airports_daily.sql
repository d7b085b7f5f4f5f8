-- Per day, the three busy airports with the highest delayed share.
SELECT date_key, delay_rank, airport_code, pct_flights_delayed, total_flights
FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY date_key
        ORDER BY pct_flights_delayed DESC, total_flights DESC, airport_code) AS INTEGER) AS delay_rank
    FROM ({daily_flight_stats})
    WHERE airport_code IS NOT NULL AND total_flights >= 20
)
WHERE delay_rank <= 3
