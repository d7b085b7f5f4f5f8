-- Silver flights from the all-text feed: strict dates, lenient delays, text flight numbers.
WITH typed AS (
    SELECT *,
        CAST(trim(fl_date) AS DATE) AS flight_date,
        CASE WHEN lower(trim(dep_delay)) = 'nan' THEN CAST('NaN' AS DOUBLE)
             WHEN regexp_matches(trim(dep_delay), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
             THEN CAST(trim(dep_delay) AS DOUBLE) END AS dep_delay_minutes,
        CASE WHEN lower(trim(arr_delay)) = 'nan' THEN CAST('NaN' AS DOUBLE)
             WHEN regexp_matches(trim(arr_delay), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
             THEN CAST(trim(arr_delay) AS DOUBLE) END AS arr_delay_minutes,
        cancelled = '1' AS is_cancelled_flag
    FROM flight_text_rows
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY flight_date, op_carrier, op_carrier_fl_num, origin, dest
        ORDER BY _ingested_at DESC, _source_file DESC,
                 fl_date DESC NULLS LAST, op_carrier DESC NULLS LAST, op_carrier_fl_num DESC NULLS LAST,
                 origin DESC NULLS LAST, dest DESC NULLS LAST, dep_delay DESC NULLS LAST,
                 arr_delay DESC NULLS LAST, cancelled DESC NULLS LAST) AS rn
    FROM typed
)
SELECT flight_date, op_carrier AS carrier_code, op_carrier_fl_num AS flight_number, origin AS origin_airport,
    dest AS dest_airport, dep_delay_minutes, arr_delay_minutes, is_cancelled_flag AS is_cancelled,
    CASE
        WHEN is_cancelled_flag THEN 'cancelled'
        WHEN dep_delay_minutes IS NULL THEN 'unknown'
        WHEN dep_delay_minutes <= 15 THEN 'on_time'
        WHEN dep_delay_minutes <= 60 THEN 'minor_delay'
        ELSE 'major_delay'
    END AS delay_category,
    _ingested_at, _source_file
FROM ranked WHERE rn = 1
