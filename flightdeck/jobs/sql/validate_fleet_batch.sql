-- The seven utilization landing rules per batch.
WITH counts AS (
    SELECT _source_file,
        count(*) FILTER (WHERE fl_date IS NULL) AS fl_date_not_null,
        count(*) FILTER (WHERE aircraft_key IS NULL) AS aircraft_key_not_null,
        count(*) FILTER (WHERE airport_code IS NOT NULL
            AND airport_code NOT IN (SELECT airport_code FROM airports WHERE airport_code IS NOT NULL)) AS airport_code_in_set,
        count(*) FILTER (WHERE operational_status IS NOT NULL
            AND operational_status NOT IN ('Active', 'Maintenance', 'Retired')) AS operational_status_in_set,
        count(*) FILTER (WHERE coalesce(NOT (scheduled_flight_count >= completed_flight_count), false)
            OR ((scheduled_flight_count IS NULL) <> (completed_flight_count IS NULL))) AS scheduled_ge_completed,
        count(*) FILTER (WHERE coalesce(NOT (scheduled_flight_count >= cancelled_flight_count), false)
            OR ((scheduled_flight_count IS NULL) <> (cancelled_flight_count IS NULL))) AS scheduled_ge_cancelled,
        count(*) FILTER (WHERE coalesce(NOT (scheduled_flight_count = completed_flight_count + cancelled_flight_count), false)
            OR ((scheduled_flight_count IS NULL) <> ((completed_flight_count + cancelled_flight_count) IS NULL))) AS scheduled_eq_sum
    FROM fleet_days GROUP BY _source_file
),
long AS (
    UNPIVOT counts ON COLUMNS(* EXCLUDE (_source_file)) INTO NAME rule VALUE failing_rows
)
SELECT _source_file, rule, CAST(failing_rows AS BIGINT) AS failing_rows, failing_rows = 0 AS passed,
    sum(failing_rows) OVER (PARTITION BY _source_file) = 0 AS batch_passed
FROM long
