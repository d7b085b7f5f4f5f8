-- Delay-category counts, on-time share and mean departure delay per carrier and month.
SELECT carrier_code, CAST(date_trunc('month', flight_date) AS DATE) AS month_start,
    count(*) AS total_flights,
    count(*) FILTER (WHERE delay_category = 'on_time') AS on_time_flights,
    count(*) FILTER (WHERE delay_category = 'minor_delay') AS minor_delay_flights,
    count(*) FILTER (WHERE delay_category = 'major_delay') AS major_delay_flights,
    count(*) FILTER (WHERE delay_category = 'cancelled') AS cancelled_flights,
    count(*) FILTER (WHERE delay_category = 'unknown') AS unknown_flights,
    CAST((count(*) FILTER (WHERE delay_category = 'on_time') * 2000 + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS on_time_pct,
    {exact_mean(dep_delay_minutes, 1)} AS avg_dep_delay_minutes
FROM ({stage_flights})
GROUP BY 1, 2
