-- Silver utilization over the loads before 2026-07-01 (the first of two merge runs).
WITH typed AS (
    SELECT *, CAST(trim(fl_date) AS DATE) AS flight_date, is_scheduled_day = 1 AS scheduled FROM fleet_days
    WHERE _ingested_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY flight_date, aircraft_key, airport_code
        ORDER BY _ingested_at DESC, _source_file DESC,
                 fl_date DESC NULLS LAST, aircraft_key DESC NULLS LAST, airport_code DESC NULLS LAST,
                 operational_status DESC NULLS LAST, is_scheduled_day DESC NULLS LAST,
                 scheduled_flight_count DESC NULLS LAST, completed_flight_count DESC NULLS LAST,
                 cancelled_flight_count DESC NULLS LAST, block_hours DESC NULLS LAST,
                 flight_hours DESC NULLS LAST, total_distance_km DESC NULLS LAST,
                 total_passengers_carried DESC NULLS LAST, available_seat_kilometers DESC NULLS LAST,
                 revenue_passenger_kilometers DESC NULLS LAST) AS rn
    FROM typed
)
SELECT flight_date, aircraft_key, airport_code, operational_status, scheduled AS is_scheduled_day,
    scheduled_flight_count, completed_flight_count, cancelled_flight_count, block_hours, flight_hours,
    total_distance_km, total_passengers_carried, available_seat_kilometers, revenue_passenger_kilometers,
    CASE
        WHEN operational_status <> 'Active' THEN 'grounded'
        WHEN NOT scheduled THEN 'idle'
        WHEN completed_flight_count >= 3 THEN 'heavy_use'
        ELSE 'light_use'
    END AS utilization_level,
    _ingested_at, _source_file
FROM ranked WHERE rn = 1
