-- Raw utilization rows with inconsistent flight counts, one row per broken rule.
WITH checked AS (
    SELECT *,
        coalesce(NOT (scheduled_flight_count >= completed_flight_count), false)
            OR ((scheduled_flight_count IS NULL) <> (completed_flight_count IS NULL)) AS ge_completed,
        coalesce(NOT (scheduled_flight_count >= cancelled_flight_count), false)
            OR ((scheduled_flight_count IS NULL) <> (cancelled_flight_count IS NULL)) AS ge_cancelled,
        coalesce(NOT (scheduled_flight_count = completed_flight_count + cancelled_flight_count), false)
            OR ((scheduled_flight_count IS NULL) <> ((completed_flight_count + cancelled_flight_count) IS NULL)) AS eq_sum
    FROM fleet_days
)
SELECT rule, fl_date, aircraft_key, airport_code, _ingested_at, scheduled_flight_count, completed_flight_count,
    cancelled_flight_count
FROM (
    SELECT 'scheduled_ge_completed' AS rule, * FROM checked WHERE ge_completed
    UNION ALL SELECT 'scheduled_ge_cancelled', * FROM checked WHERE ge_cancelled
    UNION ALL SELECT 'scheduled_eq_sum', * FROM checked WHERE eq_sum
)
