-- Aircraft-days with completed flights while the listed status was Retired or Stored.
WITH versions AS (
    SELECT *, CASE WHEN valid_from = min(valid_from) OVER (PARTITION BY tail_number)
        THEN TIMESTAMPTZ '2026-01-01 00:00:00+00' ELSE valid_from END AS version_from
    FROM ({_aircraft_versions})
),
days AS (SELECT *, CAST(flight_date AS TIMESTAMP) AT TIME ZONE 'UTC' AS moment FROM ({stage_fleet_days}))
SELECT d.flight_date, d.aircraft_key, d.airport_code, v.status, v.version_from AS version_valid_from,
    d.completed_flight_count
FROM days d JOIN versions v
    ON v.tail_number = d.aircraft_key AND v.version_from <= d.moment AND (v.valid_to IS NULL OR d.moment < v.valid_to)
WHERE d.completed_flight_count > 0 AND v.status IN ('Retired', 'Stored')
