-- Per origin airport, cancellation rates on severe and on calm weather days.
WITH paired AS (
    SELECT f.origin_airport AS airport_code, f.is_cancelled, w.has_severe_weather
    FROM ({stage_flights}) f
    JOIN ({stage_weather}) w ON w.airport_code = f.origin_airport AND w.observation_date = f.flight_date
    WHERE w.has_severe_weather IS NOT NULL
)
SELECT airport_code,
    count(*) FILTER (WHERE has_severe_weather) AS severe_flights,
    count(*) FILTER (WHERE has_severe_weather AND is_cancelled) AS severe_cancelled,
    count(*) FILTER (WHERE NOT has_severe_weather) AS calm_flights,
    count(*) FILTER (WHERE NOT has_severe_weather AND is_cancelled) AS calm_cancelled,
    CASE WHEN count(*) FILTER (WHERE has_severe_weather) > 0 THEN CAST((count(*) FILTER (WHERE has_severe_weather AND is_cancelled) * 20000 + count(*) FILTER (WHERE has_severe_weather)) // (2 * count(*) FILTER (WHERE has_severe_weather)) AS DOUBLE) / 100 END AS severe_cancel_pct,
    CASE WHEN count(*) FILTER (WHERE NOT has_severe_weather) > 0 THEN CAST((count(*) FILTER (WHERE NOT has_severe_weather AND is_cancelled) * 20000 + count(*) FILTER (WHERE NOT has_severe_weather)) // (2 * count(*) FILTER (WHERE NOT has_severe_weather)) AS DOUBLE) / 100 END AS calm_cancel_pct
FROM paired
GROUP BY 1
