-- Delay figures of each date and origin as they stood after every load: each load is joined with
-- all versions known by then, and the latest version of each flight counts.
WITH versions AS (
    SELECT *, CAST(trim(fl_date) AS DATE) AS day FROM flight_rows
    QUALIFY row_number() OVER (
        PARTITION BY CAST(trim(fl_date) AS DATE), op_carrier, op_carrier_fl_num, origin, dest, _ingested_at
        ORDER BY _source_file DESC NULLS LAST, fl_date DESC NULLS LAST, dep_delay DESC NULLS LAST,
            arr_delay DESC NULLS LAST, cancelled DESC NULLS LAST) = 1
),
loads AS (SELECT DISTINCT day, origin, _ingested_at AS loaded_at FROM versions),
known AS (
    SELECT l.day, l.origin, loaded_at, coalesce(cancelled = 1, false) AS gone, coalesce(dep_delay > 15, false) AS late
    FROM loads l JOIN versions v
        ON l.day IS NOT DISTINCT FROM v.day AND l.origin IS NOT DISTINCT FROM v.origin AND v._ingested_at <= loaded_at
    QUALIFY row_number() OVER (
        PARTITION BY l.day, l.origin, loaded_at, op_carrier, op_carrier_fl_num, dest ORDER BY _ingested_at DESC) = 1
),
figures AS (
    SELECT day, origin, loaded_at, count(*) AS total_flights, count(*) FILTER (WHERE gone) AS cancelled_flights,
        (count(*) FILTER (WHERE late AND NOT gone) * 2000 + count(*)) // (2 * count(*)) AS tenths
    FROM known GROUP BY ALL
)
SELECT CAST(strftime(day, '%Y%m%d') AS INTEGER) AS date_key, origin AS airport_code, loaded_at,
    CAST(row_number() OVER loads AS INTEGER) AS revision,
    CAST(date_diff('day', day, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS days_after,
    total_flights, cancelled_flights, CAST(tenths AS DOUBLE) / 10 AS pct_flights_delayed,
    CAST(tenths - last_value(tenths) OVER (loads ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS DOUBLE) / 10 AS pct_off_final
FROM figures WINDOW loads AS (PARTITION BY day, origin ORDER BY loaded_at)
