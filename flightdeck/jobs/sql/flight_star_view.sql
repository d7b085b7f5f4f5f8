-- Staged flights with carrier, both airport roles and calendar attributes.
WITH calendar AS (
    SELECT CAST(d AS DATE) AS date_day, dayname(d) AS day_name, dayofweek(d) IN (0, 6) AS is_weekend
    FROM range(DATE '2026-01-01', DATE '2031-01-01', INTERVAL 1 DAY) t(d)
)
SELECT CAST(strftime(f.flight_date, '%Y%m%d') AS INTEGER) AS date_key, f.flight_date, f.carrier_code, f.flight_number,
    f.origin_airport, f.dest_airport, f.delay_category, f.dep_delay_minutes, c.carrier_name,
    o.airport_name AS origin_airport_name, o.city AS origin_city, d.airport_name AS dest_airport_name,
    d.city AS dest_city, cal.day_name, cal.is_weekend
FROM ({stage_flights}) f
LEFT JOIN carriers c ON c.carrier_code = f.carrier_code
LEFT JOIN airports o ON o.airport_code = f.origin_airport
LEFT JOIN airports d ON d.airport_code = f.dest_airport
LEFT JOIN calendar cal ON cal.date_day = f.flight_date
