-- Raw utilization with counts and measures zeroed on inactive aircraft-days.
WITH rules AS (
    SELECT *, coalesce(operational_status IN ('Maintenance', 'Retired') OR is_scheduled_day = 0, false) AS inactive,
        coalesce(completed_flight_count = 0, false) AS no_flights
    FROM fleet_days
)
SELECT fl_date, aircraft_key, airport_code, operational_status,
    CASE WHEN inactive THEN 0 ELSE is_scheduled_day END AS is_scheduled_day,
    CASE WHEN inactive THEN 0 ELSE scheduled_flight_count END AS scheduled_flight_count,
    CASE WHEN inactive THEN 0 ELSE completed_flight_count END AS completed_flight_count,
    CASE WHEN inactive THEN 0 ELSE cancelled_flight_count END AS cancelled_flight_count,
    CASE WHEN inactive OR no_flights THEN 0.0 ELSE block_hours END AS block_hours,
    CASE WHEN inactive OR no_flights THEN 0.0 ELSE flight_hours END AS flight_hours,
    CASE WHEN inactive OR no_flights THEN 0 ELSE total_distance_km END AS total_distance_km,
    CASE WHEN inactive OR no_flights THEN 0 ELSE total_passengers_carried END AS total_passengers_carried,
    CASE WHEN inactive OR no_flights THEN 0 ELSE available_seat_kilometers END AS available_seat_kilometers,
    CASE WHEN inactive OR no_flights THEN 0 ELSE revenue_passenger_kilometers END AS revenue_passenger_kilometers,
    _ingested_at, _source_file
FROM rules
