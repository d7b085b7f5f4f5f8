-- Every raw flight row with the sorted names of the landing rules it breaks.
WITH tagged AS (
    SELECT r.*, list_sort(list_filter([
        CASE WHEN fl_date IS NULL THEN 'fl_date_not_null' END,
        CASE WHEN op_carrier IS NULL THEN 'op_carrier_not_null' END,
        CASE WHEN op_carrier_fl_num IS NULL THEN 'op_carrier_fl_num_not_null' END,
        CASE WHEN origin IS NULL THEN 'origin_not_null' END,
        CASE WHEN dest IS NULL THEN 'dest_not_null' END,
        CASE WHEN op_carrier IS NOT NULL AND op_carrier NOT IN (SELECT carrier_code FROM carriers WHERE carrier_code IS NOT NULL) THEN 'op_carrier_in_set' END,
        CASE WHEN origin IS NOT NULL AND origin NOT IN (SELECT airport_code FROM airports WHERE airport_code IS NOT NULL) THEN 'origin_in_set' END,
        CASE WHEN dest IS NOT NULL AND dest NOT IN (SELECT airport_code FROM airports WHERE airport_code IS NOT NULL) THEN 'dest_in_set' END,
        CASE WHEN cancelled IS NOT NULL AND cancelled NOT IN (0, 1) THEN 'cancelled_in_set' END,
        CASE WHEN op_carrier_fl_num < 100 OR op_carrier_fl_num > 9999 THEN 'op_carrier_fl_num_between' END,
        CASE WHEN NOT isnan(dep_delay) AND (dep_delay < -60 OR dep_delay > 500) THEN 'dep_delay_between' END
    ], lambda x: x IS NOT NULL)) AS failed_rules
    FROM flight_rows r
)
SELECT fl_date, op_carrier, op_carrier_fl_num, origin, dest, dep_delay, arr_delay, cancelled, _ingested_at, _source_file,
    failed_rules, len(failed_rules) > 0 AS quarantined
FROM tagged
