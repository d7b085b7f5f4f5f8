-- Load-by-load date-based backfill of the utilization fact.
WITH typed AS (SELECT *, CAST(trim(fl_date) AS DATE) AS flight_date FROM fleet_days),
loads AS (SELECT _ingested_at AS load, max(flight_date) AS newest FROM typed GROUP BY 1),
marks AS (
    SELECT load, load = min(load) OVER () AS first_load,
        max(newest) OVER (ORDER BY load ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark_before
    FROM loads
),
first_seen AS (SELECT flight_date, aircraft_key, airport_code, min(_ingested_at) AS l0 FROM typed GROUP BY 1, 2, 3),
entering AS (
    SELECT t.* FROM typed t
    JOIN first_seen f ON t.flight_date IS NOT DISTINCT FROM f.flight_date
        AND t.aircraft_key IS NOT DISTINCT FROM f.aircraft_key
        AND t.airport_code IS NOT DISTINCT FROM f.airport_code AND t._ingested_at = f.l0
    JOIN marks m ON m.load = f.l0
    WHERE m.first_load OR t.flight_date > m.mark_before
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY flight_date, aircraft_key, airport_code
        ORDER BY _source_file DESC, fl_date DESC NULLS LAST, aircraft_key DESC NULLS LAST, airport_code DESC NULLS LAST,
                 operational_status DESC NULLS LAST, is_scheduled_day DESC NULLS LAST,
                 scheduled_flight_count DESC NULLS LAST, completed_flight_count DESC NULLS LAST,
                 cancelled_flight_count DESC NULLS LAST, block_hours DESC NULLS LAST, flight_hours DESC NULLS LAST,
                 total_distance_km DESC NULLS LAST, total_passengers_carried DESC NULLS LAST,
                 available_seat_kilometers DESC NULLS LAST, revenue_passenger_kilometers DESC NULLS LAST) AS rn
    FROM entering
)
SELECT CAST(strftime(flight_date, '%Y%m%d') AS INTEGER) AS date_key, flight_date, aircraft_key, airport_code,
    operational_status, is_scheduled_day = 1 AS is_scheduled_day, scheduled_flight_count, completed_flight_count,
    cancelled_flight_count, block_hours, flight_hours, total_distance_km, total_passengers_carried,
    available_seat_kilometers, revenue_passenger_kilometers,
    CASE
        WHEN operational_status <> 'Active' THEN 'grounded'
        WHEN NOT (is_scheduled_day = 1) THEN 'idle'
        WHEN completed_flight_count >= 3 THEN 'heavy_use'
        ELSE 'light_use'
    END AS utilization_level
FROM ranked WHERE rn = 1
