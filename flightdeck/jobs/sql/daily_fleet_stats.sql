-- Per day and airport: aircraft present, completed flights, heavy-use count, mean block hours.
WITH stg AS ({stage_fleet_days})
SELECT
    CAST(strftime(flight_date, '%Y%m%d') AS INTEGER) AS date_key,
    airport_code,
    count(*) AS aircraft_present_count,
    sum(completed_flight_count) AS total_completed_flights,
    count(*) FILTER (WHERE utilization_level = 'heavy_use') AS heavy_use_aircraft_count,
    {exact_mean(block_hours, 1)} AS avg_block_hours
FROM stg
GROUP BY 1, 2
