-- Dimension primary keys and fact foreign keys checked against the data.
WITH calendar AS (
    SELECT CAST(strftime(CAST(d AS DATE), '%Y%m%d') AS INTEGER) AS date_key
    FROM range(DATE '2026-01-01', DATE '2031-01-01', INTERVAL 1 DAY) t(d)
),
flights AS (SELECT *, CAST(strftime(flight_date, '%Y%m%d') AS INTEGER) AS date_key FROM ({stage_flights})),
weather AS (SELECT *, CAST(strftime(observation_date, '%Y%m%d') AS INTEGER) AS date_key FROM ({stage_weather})),
fleet AS (SELECT *, CAST(strftime(flight_date, '%Y%m%d') AS INTEGER) AS date_key FROM ({stage_fleet_days})),
pk AS (
    SELECT 'dim_date' AS table_name, 'date_key' AS column_name,
        (SELECT count(*) FROM calendar WHERE date_key IS NULL OR date_key IN (SELECT date_key FROM calendar GROUP BY 1 HAVING count(*) > 1)) AS violations
    UNION ALL SELECT 'dim_airport', 'airport_code',
        (SELECT count(*) FROM airports WHERE airport_code IS NULL OR airport_code IN (SELECT airport_code FROM airports GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'dim_carrier', 'carrier_code',
        (SELECT count(*) FROM carriers WHERE carrier_code IS NULL OR carrier_code IN (SELECT carrier_code FROM carriers GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'dim_aircraft', 'tail_number',
        (SELECT count(*) FROM aircraft WHERE tail_number IS NULL OR tail_number IN (SELECT tail_number FROM aircraft GROUP BY 1 HAVING count(*) > 1))
),
fk AS (
    SELECT 'fact_flight_performance' AS table_name, 'date_key' AS column_name,
        (SELECT count(*) FROM flights WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM calendar)) AS violations
    UNION ALL SELECT 'fact_flight_performance', 'carrier_code',
        (SELECT count(*) FROM flights WHERE carrier_code IS NOT NULL AND carrier_code NOT IN (SELECT carrier_code FROM carriers WHERE carrier_code IS NOT NULL))
    UNION ALL SELECT 'fact_flight_performance', 'origin_airport',
        (SELECT count(*) FROM flights WHERE origin_airport IS NOT NULL AND origin_airport NOT IN (SELECT airport_code FROM airports WHERE airport_code IS NOT NULL))
    UNION ALL SELECT 'fact_flight_performance', 'dest_airport',
        (SELECT count(*) FROM flights WHERE dest_airport IS NOT NULL AND dest_airport NOT IN (SELECT airport_code FROM airports WHERE airport_code IS NOT NULL))
    UNION ALL SELECT 'fact_weather_observation', 'date_key',
        (SELECT count(*) FROM weather WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM calendar))
    UNION ALL SELECT 'fact_weather_observation', 'airport_code',
        (SELECT count(*) FROM weather WHERE airport_code IS NOT NULL AND airport_code NOT IN (SELECT airport_code FROM airports WHERE airport_code IS NOT NULL))
    UNION ALL SELECT 'fact_aircraft_utilization', 'date_key',
        (SELECT count(*) FROM fleet WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM calendar))
    UNION ALL SELECT 'fact_aircraft_utilization', 'aircraft_key',
        (SELECT count(*) FROM fleet WHERE aircraft_key IS NOT NULL AND aircraft_key NOT IN (SELECT tail_number FROM aircraft WHERE tail_number IS NOT NULL))
    UNION ALL SELECT 'fact_aircraft_utilization', 'airport_code',
        (SELECT count(*) FROM fleet WHERE airport_code IS NOT NULL AND airport_code NOT IN (SELECT airport_code FROM airports WHERE airport_code IS NOT NULL))
)
SELECT table_name, column_name, 'primary_key' AS kind, CAST(violations AS BIGINT) AS violations FROM pk
UNION ALL
SELECT table_name, column_name, 'foreign_key', CAST(violations AS BIGINT) FROM fk
