-- Per aircraft and month: days, activity, flights, hours, seat-kilometres and load factor.
SELECT aircraft_key, CAST(date_trunc('month', flight_date) AS DATE) AS month_start,
    count(*) AS days_present,
    count(*) FILTER (WHERE operational_status = 'Active') AS active_days,
    CAST(sum(completed_flight_count) AS BIGINT) AS completed_flights,
    {exact_sum(block_hours, 2)} AS block_hours,
    CAST(sum(available_seat_kilometers) AS BIGINT) AS ask,
    CAST(sum(revenue_passenger_kilometers) AS BIGINT) AS rpk,
    CASE WHEN sum(available_seat_kilometers) <> 0
        THEN round(sum(revenue_passenger_kilometers) / CAST(sum(available_seat_kilometers) AS DOUBLE) * 100, 2) END
        AS load_factor_pct
FROM ({stage_fleet_days})
GROUP BY 1, 2
