-- Silver weather over the loads before 2026-07-01 (the first of two merge runs).
WITH typed AS (
    SELECT *, CAST(trim(obs_date) AS DATE) AS observation_date FROM weather_rows
    WHERE _ingested_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY observation_date, airport_code
        ORDER BY _ingested_at DESC, _source_file DESC,
                 obs_date DESC NULLS LAST, airport_code DESC NULLS LAST, avg_temp_c DESC NULLS LAST,
                 precipitation_mm DESC NULLS LAST, avg_wind_speed_kmh DESC NULLS LAST,
                 visibility_km DESC NULLS LAST, has_severe_weather DESC NULLS LAST) AS rn
    FROM typed
)
SELECT observation_date, airport_code, avg_temp_c, precipitation_mm, avg_wind_speed_kmh, visibility_km,
    has_severe_weather = 1 AS has_severe_weather,
    CASE
        WHEN month(observation_date) IN (12, 1, 2) THEN 'Winter'
        WHEN month(observation_date) IN (3, 4, 5) THEN 'Spring'
        WHEN month(observation_date) IN (6, 7, 8) THEN 'Summer'
        ELSE 'Fall'
    END AS season
FROM ranked WHERE rn = 1
