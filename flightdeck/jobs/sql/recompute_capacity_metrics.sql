-- Expected block hours, seats, ASK and RPK per utilization row, with a mismatch flag.
SELECT fl_date, aircraft_key, airport_code, _ingested_at,
    CAST(180 * completed_flight_count AS BIGINT) AS offered_seats,
    round_even(flight_hours + 0.5 * completed_flight_count, 2) AS expected_block_hours,
    CAST(180 * completed_flight_count AS BIGINT) * total_distance_km AS expected_ask,
    CAST(total_passengers_carried AS BIGINT) * total_distance_km AS expected_rpk,
    round_even(flight_hours + 0.5 * completed_flight_count, 2) <> block_hours
        OR CAST(180 * completed_flight_count AS BIGINT) * total_distance_km <> available_seat_kilometers
        OR CAST(total_passengers_carried AS BIGINT) * total_distance_km <> revenue_passenger_kilometers
        AS capacity_mismatch
FROM fleet_days
