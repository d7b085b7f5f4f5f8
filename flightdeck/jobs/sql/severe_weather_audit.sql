-- Weather rows whose stored severe flag disagrees with the flag recomputed from the readings.
WITH expected AS (
    SELECT *,
        CASE
            WHEN (precipitation_mm IS NOT NULL AND NOT isnan(precipitation_mm) AND precipitation_mm > 8)
              OR (avg_wind_speed_kmh IS NOT NULL AND NOT isnan(avg_wind_speed_kmh) AND avg_wind_speed_kmh > 30)
              OR (visibility_km IS NOT NULL AND NOT isnan(visibility_km) AND visibility_km < 2) THEN 1
            WHEN precipitation_mm IS NULL OR isnan(precipitation_mm) OR avg_wind_speed_kmh IS NULL
              OR isnan(avg_wind_speed_kmh) OR visibility_km IS NULL OR isnan(visibility_km) THEN NULL
            ELSE 0
        END AS expected_severe
    FROM weather_rows
)
SELECT obs_date, airport_code, precipitation_mm, avg_wind_speed_kmh, visibility_km, has_severe_weather,
    CAST(expected_severe AS BIGINT) AS expected_severe, _ingested_at
FROM expected
WHERE has_severe_weather IS DISTINCT FROM expected_severe
