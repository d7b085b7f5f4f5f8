-- Every recorded change of an aircraft's status, operator or seat capacity.
SELECT tail_number, changed_at, old_status, new_status, old_operator_airline, new_operator_airline,
    old_seat_capacity, new_seat_capacity
FROM (
    SELECT tail_number, valid_from AS changed_at,
        lag(status) OVER w AS old_status, status AS new_status,
        lag(operator_airline) OVER w AS old_operator_airline, operator_airline AS new_operator_airline,
        lag(total_seat_capacity) OVER w AS old_seat_capacity, total_seat_capacity AS new_seat_capacity,
        row_number() OVER w AS n
    FROM ({_aircraft_versions})
    WINDOW w AS (PARTITION BY tail_number ORDER BY valid_from)
)
WHERE n > 1
