-- Backfilling load by load from an empty fact equals a full build.
SELECT CAST(strftime(flight_date, '%Y%m%d') AS INTEGER) AS date_key, flight_date, carrier_code, flight_number,
    origin_airport, dest_airport, dep_delay_minutes, arr_delay_minutes, is_cancelled, delay_category, _ingested_at
FROM ({stage_flights})
