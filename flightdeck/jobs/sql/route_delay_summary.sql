-- Delay and cancellation profile of every origin-destination route.
SELECT origin_airport, dest_airport,
    count(*) AS total_flights,
    count(*) FILTER (WHERE is_cancelled) AS cancelled_flights,
    count(*) FILTER (WHERE delay_category = 'major_delay') AS major_delay_flights,
    {exact_mean(dep_delay_minutes, 1)} AS avg_dep_delay_minutes,
    {exact_mean(arr_delay_minutes, 1)} AS avg_arr_delay_minutes
FROM ({stage_flights})
GROUP BY 1, 2
