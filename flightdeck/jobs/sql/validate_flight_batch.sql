-- The eleven flight landing rules per batch.
WITH flagged AS (
    SELECT r.*,
        r.op_carrier IS NOT NULL AND r.op_carrier NOT IN (SELECT carrier_code FROM carriers WHERE carrier_code IS NOT NULL) AS bad_carrier,
        r.origin IS NOT NULL AND r.origin NOT IN (SELECT airport_code FROM airports WHERE airport_code IS NOT NULL) AS bad_origin,
        r.dest IS NOT NULL AND r.dest NOT IN (SELECT airport_code FROM airports WHERE airport_code IS NOT NULL) AS bad_dest
    FROM flight_rows r
),
counts AS (
    SELECT _source_file,
        count(*) FILTER (WHERE fl_date IS NULL) AS fl_date_not_null,
        count(*) FILTER (WHERE op_carrier IS NULL) AS op_carrier_not_null,
        count(*) FILTER (WHERE op_carrier_fl_num IS NULL) AS op_carrier_fl_num_not_null,
        count(*) FILTER (WHERE origin IS NULL) AS origin_not_null,
        count(*) FILTER (WHERE dest IS NULL) AS dest_not_null,
        count(*) FILTER (WHERE bad_carrier) AS op_carrier_in_set,
        count(*) FILTER (WHERE bad_origin) AS origin_in_set,
        count(*) FILTER (WHERE bad_dest) AS dest_in_set,
        count(*) FILTER (WHERE cancelled IS NOT NULL AND cancelled NOT IN (0, 1)) AS cancelled_in_set,
        count(*) FILTER (WHERE op_carrier_fl_num < 100 OR op_carrier_fl_num > 9999) AS op_carrier_fl_num_between,
        count(*) FILTER (WHERE NOT isnan(dep_delay) AND (dep_delay < -60 OR dep_delay > 500)) AS dep_delay_between
    FROM flagged GROUP BY _source_file
),
long AS (
    UNPIVOT counts ON COLUMNS(* EXCLUDE (_source_file)) INTO NAME rule VALUE failing_rows
)
SELECT _source_file, rule, CAST(failing_rows AS BIGINT) AS failing_rows, failing_rows = 0 AS passed,
    sum(failing_rows) OVER (PARTITION BY _source_file) = 0 AS batch_passed
FROM long
