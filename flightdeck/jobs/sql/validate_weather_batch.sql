-- The six weather landing rules per batch.
WITH counts AS (
    SELECT _source_file,
        count(*) FILTER (WHERE obs_date IS NULL) AS obs_date_not_null,
        count(*) FILTER (WHERE airport_code IS NULL) AS airport_code_not_null,
        count(*) FILTER (WHERE airport_code IS NOT NULL
            AND airport_code NOT IN (SELECT airport_code FROM airports WHERE airport_code IS NOT NULL)) AS airport_code_in_set,
        count(*) FILTER (WHERE has_severe_weather IS NOT NULL AND has_severe_weather NOT IN (0, 1)) AS has_severe_weather_in_set,
        count(*) FILTER (WHERE NOT isnan(avg_temp_c) AND (avg_temp_c < -50 OR avg_temp_c > 80)) AS avg_temp_c_between,
        count(*) FILTER (WHERE NOT isnan(precipitation_mm) AND precipitation_mm < 0) AS precipitation_mm_between
    FROM weather_rows GROUP BY _source_file
),
long AS (
    UNPIVOT counts ON COLUMNS(* EXCLUDE (_source_file)) INTO NAME rule VALUE failing_rows
)
SELECT _source_file, rule, CAST(failing_rows AS BIGINT) AS failing_rows, failing_rows = 0 AS passed,
    sum(failing_rows) OVER (PARTITION BY _source_file) = 0 AS batch_passed
FROM long
