-- Silent days of Active aircraft in each feed, one by one, joined into runs of three or more.
WITH versions AS (
    SELECT *, CASE WHEN valid_from = min(valid_from) OVER (PARTITION BY tail_number)
        THEN TIMESTAMPTZ '2026-01-01 00:00:00+00' ELSE valid_from END AS version_from
    FROM ({_aircraft_versions})
),
present AS (
    SELECT DISTINCT 'fleet_days' AS feed, aircraft_key, CAST(trim(fl_date) AS DATE) AS day FROM fleet_days WHERE aircraft_key IS NOT NULL AND fl_date IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'station_fleet_days', aircraft_key, CAST(trim(fl_date) AS DATE) FROM station_fleet_days WHERE aircraft_key IS NOT NULL AND fl_date IS NOT NULL
),
latest AS (SELECT feed, max(day) AS latest FROM present GROUP BY feed),
days AS (
    SELECT feed, aircraft_key, CAST(unnest(generate_series(min(day), any_value(latest), INTERVAL 1 DAY)) AS DATE) AS day
    FROM present JOIN latest USING (feed) GROUP BY feed, aircraft_key
),
silent AS (
    SELECT d.* FROM days d
    JOIN versions v ON v.tail_number = d.aircraft_key AND v.status = 'Active'
        AND v.version_from <= CAST(d.day AS TIMESTAMP) AT TIME ZONE 'UTC'
        AND (v.valid_to IS NULL OR CAST(d.day AS TIMESTAMP) AT TIME ZONE 'UTC' < v.valid_to)
    ANTI JOIN present p ON p.feed = d.feed AND p.aircraft_key = d.aircraft_key AND p.day = d.day
),
numbered AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY feed, aircraft_key ORDER BY day) AS INTEGER) AS run FROM silent),
runs AS (
    SELECT feed, aircraft_key, min(day) AS gap_start, max(day) AS gap_end, CAST(count(*) AS INTEGER) AS gap_days
    FROM numbered GROUP BY feed, aircraft_key, run HAVING count(*) >= 3
)
SELECT r.*, max(p.day) FILTER (WHERE p.day < gap_start) AS last_seen, min(p.day) FILTER (WHERE p.day > gap_end) AS next_seen
FROM runs r JOIN present p USING (feed, aircraft_key)
GROUP BY ALL
