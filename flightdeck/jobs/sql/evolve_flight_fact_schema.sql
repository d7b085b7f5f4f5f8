-- The flight fact after a first build and a merge whose Silver rows carry a new load_day column.
WITH first_run AS (
    SELECT * FROM ({stage_flights}) WHERE _ingested_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
),
mark AS (SELECT max(_ingested_at) AS m FROM first_run),
changes AS (
    SELECT *, CAST(_ingested_at AS DATE) AS load_day FROM ({stage_flights})
    WHERE _ingested_at > (SELECT m FROM mark)
),
kept AS (
    SELECT f.*, CAST(NULL AS DATE) AS load_day FROM first_run f
    WHERE NOT EXISTS (
        SELECT 1 FROM changes c
        WHERE c.flight_date IS NOT DISTINCT FROM f.flight_date AND c.carrier_code IS NOT DISTINCT FROM f.carrier_code
          AND c.flight_number IS NOT DISTINCT FROM f.flight_number AND c.origin_airport IS NOT DISTINCT FROM f.origin_airport
          AND c.dest_airport IS NOT DISTINCT FROM f.dest_airport)
)
SELECT CAST(strftime(flight_date, '%Y%m%d') AS INTEGER) AS date_key, flight_date, carrier_code, flight_number,
    origin_airport, dest_airport, dep_delay_minutes, arr_delay_minutes, is_cancelled, delay_category, _ingested_at, load_day
FROM (SELECT * FROM kept UNION ALL SELECT * FROM changes)
