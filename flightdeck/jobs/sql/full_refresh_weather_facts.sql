-- The weather fact rebuilt from every Silver row.
SELECT CAST(strftime(observation_date, '%Y%m%d') AS INTEGER) AS date_key, observation_date, airport_code, avg_temp_c,
    precipitation_mm, avg_wind_speed_kmh, visibility_km, has_severe_weather, season
FROM ({stage_weather})
