-- The utilization fact after a first build and one merge by operation date.
WITH first_run AS ({_fleet_first_run}),
mark AS (SELECT max(flight_date) AS m FROM first_run),
merged AS (
    SELECT * FROM first_run
    UNION ALL
    SELECT * FROM ({stage_fleet_days}) WHERE flight_date > (SELECT m FROM mark)
)
SELECT CAST(strftime(flight_date, '%Y%m%d') AS INTEGER) AS date_key, flight_date, aircraft_key, airport_code,
    operational_status, is_scheduled_day, scheduled_flight_count, completed_flight_count, cancelled_flight_count,
    block_hours, flight_hours, total_distance_km, total_passengers_carried, available_seat_kilometers,
    revenue_passenger_kilometers, utilization_level
FROM merged
