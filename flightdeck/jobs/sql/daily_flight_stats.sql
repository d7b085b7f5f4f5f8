-- Per day and origin airport: counts, mean delays and the share of delayed departures.
WITH stg AS ({stage_flights})
SELECT
    CAST(strftime(flight_date, '%Y%m%d') AS INTEGER) AS date_key,
    origin_airport AS airport_code,
    count(*) AS total_flights,
    count(*) FILTER (WHERE is_cancelled) AS cancelled_flights,
    {exact_mean(dep_delay_minutes, 1)} AS avg_dep_delay_minutes,
    {exact_mean(arr_delay_minutes, 1)} AS avg_arr_delay_minutes,
    count(*) FILTER (WHERE delay_category = 'major_delay') AS major_delay_flights,
    CAST((count(*) FILTER (WHERE delay_category IN ('minor_delay', 'major_delay')) * 2000 + count(*)) // (2 * count(*)) AS DOUBLE) / 10
        AS pct_flights_delayed
FROM stg
GROUP BY 1, 2
