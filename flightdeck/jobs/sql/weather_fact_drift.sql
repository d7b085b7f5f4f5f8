-- Keys where the incremental weather fact disagrees with a full rebuild.
WITH rebuilt AS ({full_refresh_weather_facts}),
incremental AS (SELECT *, true AS marker FROM ({merge_weather_facts})),
joined AS (
    SELECT r.*, i.airport_code AS i_airport, i.observation_date AS i_date, coalesce(i.marker, false) AS present,
        i.avg_temp_c AS i_temp, i.precipitation_mm AS i_precip, i.avg_wind_speed_kmh AS i_wind,
        i.visibility_km AS i_vis, i.has_severe_weather AS i_severe, i.season AS i_season
    FROM rebuilt r LEFT JOIN incremental i
        ON r.observation_date IS NOT DISTINCT FROM i.observation_date AND r.airport_code IS NOT DISTINCT FROM i.airport_code
)
SELECT observation_date, airport_code,
    CASE WHEN present THEN 'stale' ELSE 'missing' END AS drift,
    CASE WHEN present THEN list_filter([
        CASE WHEN avg_temp_c IS DISTINCT FROM i_temp THEN 'avg_temp_c' END,
        CASE WHEN precipitation_mm IS DISTINCT FROM i_precip THEN 'precipitation_mm' END,
        CASE WHEN avg_wind_speed_kmh IS DISTINCT FROM i_wind THEN 'avg_wind_speed_kmh' END,
        CASE WHEN visibility_km IS DISTINCT FROM i_vis THEN 'visibility_km' END,
        CASE WHEN has_severe_weather IS DISTINCT FROM i_severe THEN 'has_severe_weather' END,
        CASE WHEN season IS DISTINCT FROM i_season THEN 'season' END
    ], lambda x: x IS NOT NULL) ELSE CAST([] AS VARCHAR[]) END AS changed_columns
FROM joined
WHERE NOT present OR avg_temp_c IS DISTINCT FROM i_temp OR precipitation_mm IS DISTINCT FROM i_precip
    OR avg_wind_speed_kmh IS DISTINCT FROM i_wind OR visibility_km IS DISTINCT FROM i_vis
    OR has_severe_weather IS DISTINCT FROM i_severe OR season IS DISTINCT FROM i_season
