-- Aircraft and seats per operator and status at every snapshot; repeated rows count once.
SELECT taken_at, operator_airline, status, count(*) AS aircraft_count, CAST(sum(seats) AS BIGINT) AS seat_capacity
FROM (
    SELECT taken_at, operator_airline, status, tail_number, max(total_seat_capacity) AS seats
    FROM aircraft_states GROUP BY 1, 2, 3, 4
)
GROUP BY 1, 2, 3
