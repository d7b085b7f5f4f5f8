-- Load-by-load date-based backfill: a key enters at its first load when that load dates it
-- past every date loaded before, with the values that load alone stages.
WITH typed AS (SELECT *, CAST(trim(obs_date) AS DATE) AS observation_date FROM weather_rows),
loads AS (SELECT _ingested_at AS load, max(observation_date) AS newest FROM typed GROUP BY 1),
marks AS (
    SELECT load, load = min(load) OVER () AS first_load,
        max(newest) OVER (ORDER BY load ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark_before
    FROM loads
),
first_seen AS (SELECT observation_date, airport_code, min(_ingested_at) AS l0 FROM typed GROUP BY 1, 2),
entering AS (
    SELECT t.* FROM typed t
    JOIN first_seen f ON t.observation_date IS NOT DISTINCT FROM f.observation_date
        AND t.airport_code IS NOT DISTINCT FROM f.airport_code AND t._ingested_at = f.l0
    JOIN marks m ON m.load = f.l0
    WHERE m.first_load OR t.observation_date > m.mark_before
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY observation_date, airport_code
        ORDER BY _source_file DESC, obs_date DESC NULLS LAST, airport_code DESC NULLS LAST,
                 avg_temp_c DESC NULLS LAST, precipitation_mm DESC NULLS LAST, avg_wind_speed_kmh DESC NULLS LAST,
                 visibility_km DESC NULLS LAST, has_severe_weather DESC NULLS LAST) AS rn
    FROM entering
)
SELECT CAST(strftime(observation_date, '%Y%m%d') AS INTEGER) AS date_key, observation_date, airport_code, avg_temp_c,
    precipitation_mm, avg_wind_speed_kmh, visibility_km, has_severe_weather = 1 AS has_severe_weather,
    CASE
        WHEN month(observation_date) IN (12, 1, 2) THEN 'Winter'
        WHEN month(observation_date) IN (3, 4, 5) THEN 'Spring'
        WHEN month(observation_date) IN (6, 7, 8) THEN 'Summer'
        ELSE 'Fall'
    END AS season
FROM ranked WHERE rn = 1
