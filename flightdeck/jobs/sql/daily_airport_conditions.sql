-- The daily airport mart: flights, weather and fleet per date and airport, full outer joined.
WITH f AS ({daily_flight_stats}),
w AS (
    SELECT CAST(strftime(observation_date, '%Y%m%d') AS INTEGER) AS date_key, airport_code, avg_temp_c,
        precipitation_mm, avg_wind_speed_kmh, visibility_km, has_severe_weather, season
    FROM ({stage_weather})
),
a AS ({daily_fleet_stats}),
fw AS (
    SELECT coalesce(f.date_key, w.date_key) AS date_key, coalesce(f.airport_code, w.airport_code) AS airport_code,
        f.total_flights, f.cancelled_flights, f.avg_dep_delay_minutes, f.avg_arr_delay_minutes,
        f.major_delay_flights, f.pct_flights_delayed, w.avg_temp_c, w.precipitation_mm, w.avg_wind_speed_kmh,
        w.visibility_km, w.has_severe_weather, w.season
    FROM f FULL OUTER JOIN w ON f.date_key = w.date_key AND f.airport_code = w.airport_code
)
SELECT coalesce(fw.date_key, a.date_key) AS date_key, coalesce(fw.airport_code, a.airport_code) AS airport_code,
    fw.total_flights, fw.cancelled_flights, fw.avg_dep_delay_minutes, fw.avg_arr_delay_minutes,
    fw.major_delay_flights, fw.pct_flights_delayed, fw.avg_temp_c, fw.precipitation_mm, fw.avg_wind_speed_kmh,
    fw.visibility_km, fw.has_severe_weather, fw.season,
    a.aircraft_present_count, a.total_completed_flights, a.heavy_use_aircraft_count, a.avg_block_hours
FROM fw FULL OUTER JOIN a ON fw.date_key = a.date_key AND fw.airport_code = a.airport_code
