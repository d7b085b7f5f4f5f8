-- Staged weather with airport and calendar attributes.
SELECT CAST(strftime(w.observation_date, '%Y%m%d') AS INTEGER) AS date_key, w.observation_date, w.airport_code,
    w.avg_temp_c, w.precipitation_mm, w.avg_wind_speed_kmh, w.visibility_km, w.has_severe_weather, w.season,
    a.airport_name, a.city, a.state, a.country, a.timezone,
    CASE WHEN year(w.observation_date) BETWEEN 2026 AND 2030 THEN monthname(w.observation_date) END AS month_name,
    CASE WHEN year(w.observation_date) BETWEEN 2026 AND 2030 THEN dayname(w.observation_date) END AS day_name,
    CASE WHEN year(w.observation_date) BETWEEN 2026 AND 2030 THEN dayofweek(w.observation_date) IN (0, 6) END AS is_weekend
FROM ({stage_weather}) w
LEFT JOIN airports a ON a.airport_code = w.airport_code
