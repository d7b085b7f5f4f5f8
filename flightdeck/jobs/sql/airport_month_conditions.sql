-- The daily airport mart rolled up to airport and month.
SELECT airport_code, CAST(date_trunc('month', strptime(CAST(date_key AS VARCHAR), '%Y%m%d')) AS DATE) AS month_start,
    count(total_flights) AS days_with_flights, sum(total_flights) AS total_flights,
    sum(cancelled_flights) AS cancelled_flights,
    count(*) FILTER (WHERE has_severe_weather) AS severe_weather_days,
    {exact_mean(avg_temp_c, 1)} AS avg_temp_c,
    sum(total_completed_flights) AS total_completed_flights
FROM ({daily_airport_conditions})
GROUP BY 1, 2
