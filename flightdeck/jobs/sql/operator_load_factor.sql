-- Monthly seat-kilometres and load factor per operating airline of the current aircraft list.
SELECT a.operator_airline, CAST(date_trunc('month', s.flight_date) AS DATE) AS month_start,
    count(*) AS aircraft_days,
    CAST(sum(s.available_seat_kilometers) AS BIGINT) AS ask,
    CAST(sum(s.revenue_passenger_kilometers) AS BIGINT) AS rpk,
    CASE WHEN sum(s.available_seat_kilometers) <> 0
        THEN round(sum(s.revenue_passenger_kilometers) / CAST(sum(s.available_seat_kilometers) AS DOUBLE) * 100, 2) END
        AS load_factor_pct
FROM ({stage_fleet_days}) s LEFT JOIN aircraft a ON a.tail_number = s.aircraft_key
GROUP BY 1, 2
