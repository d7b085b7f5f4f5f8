-- Age of each raw feed's newest load against the 26- and 50-hour thresholds.
WITH newest AS (
    SELECT 'flight_rows' AS source, max(_ingested_at) AS newest_load_at FROM flight_rows
    UNION ALL SELECT 'flight_text_rows', max(_ingested_at) FROM flight_text_rows
    UNION ALL SELECT 'weather_rows', max(_ingested_at) FROM weather_rows
    UNION ALL SELECT 'fleet_days', max(_ingested_at) FROM fleet_days
)
SELECT source, newest_load_at,
    (epoch_us(TIMESTAMPTZ '2027-01-03 12:00:00+00') - epoch_us(newest_load_at)) / 3600000000.0 AS age_hours,
    CASE WHEN newest_load_at IS NULL THEN 'error'
        WHEN (epoch_us(TIMESTAMPTZ '2027-01-03 12:00:00+00') - epoch_us(newest_load_at)) / 3600000000.0 <= 26 THEN 'pass'
        WHEN (epoch_us(TIMESTAMPTZ '2027-01-03 12:00:00+00') - epoch_us(newest_load_at)) / 3600000000.0 <= 50 THEN 'warn'
        ELSE 'error' END AS status
FROM newest
