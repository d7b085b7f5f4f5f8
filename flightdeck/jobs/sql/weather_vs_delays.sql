-- Cancellation and major-delay rates on severe versus calm airport-days, by season.
SELECT season, has_severe_weather, count(*) AS airport_days, sum(total_flights) AS total_flights,
    sum(cancelled_flights) AS cancelled_flights, sum(major_delay_flights) AS major_delay_flights,
    CAST((sum(cancelled_flights) * 20000 + sum(total_flights)) // (2 * sum(total_flights)) AS DOUBLE) / 100 AS cancel_rate_pct,
    CAST((sum(major_delay_flights) * 20000 + sum(total_flights)) // (2 * sum(total_flights)) AS DOUBLE) / 100 AS major_delay_rate_pct
FROM ({daily_airport_conditions})
WHERE total_flights IS NOT NULL AND season IS NOT NULL
GROUP BY 1, 2
