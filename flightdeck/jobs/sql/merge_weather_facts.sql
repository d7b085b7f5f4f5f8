-- The weather fact after a first build and one merge by date: first-run rows, plus later
-- dates from all Silver rows.
WITH first_run AS ({_weather_first_run}),
mark AS (SELECT max(observation_date) AS m FROM first_run),
merged AS (
    SELECT * FROM first_run
    UNION ALL
    SELECT observation_date, airport_code, avg_temp_c, precipitation_mm, avg_wind_speed_kmh, visibility_km,
        has_severe_weather, season
    FROM ({stage_weather}) WHERE observation_date > (SELECT m FROM mark)
)
SELECT CAST(strftime(observation_date, '%Y%m%d') AS INTEGER) AS date_key, * FROM merged
