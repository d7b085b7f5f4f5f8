-- Raw flights with both delays blanked on cancelled legs.
SELECT fl_date, op_carrier, op_carrier_fl_num, origin, dest,
    CASE WHEN cancelled = 1 THEN NULL ELSE dep_delay END AS dep_delay,
    CASE WHEN cancelled = 1 THEN NULL ELSE arr_delay END AS arr_delay,
    cancelled, _ingested_at, _source_file
FROM flight_rows
