-- Aircraft versions: a new one wherever status, operator or seat capacity changes between
-- consecutive snapshots listing the tail; each ends where the next begins.
WITH listed AS (SELECT DISTINCT * FROM aircraft_states),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY tail_number ORDER BY taken_at) AS n,
        lag(status) OVER (PARTITION BY tail_number ORDER BY taken_at) AS prev_status,
        lag(operator_airline) OVER (PARTITION BY tail_number ORDER BY taken_at) AS prev_operator,
        lag(total_seat_capacity) OVER (PARTITION BY tail_number ORDER BY taken_at) AS prev_seats
    FROM listed
),
starts AS (
    SELECT * EXCLUDE (n, prev_status, prev_operator, prev_seats), taken_at AS valid_from FROM ordered
    WHERE n = 1 OR status IS DISTINCT FROM prev_status OR operator_airline IS DISTINCT FROM prev_operator
        OR total_seat_capacity IS DISTINCT FROM prev_seats
)
SELECT * EXCLUDE (taken_at), lead(valid_from) OVER (PARTITION BY tail_number ORDER BY valid_from) AS valid_to
FROM starts
