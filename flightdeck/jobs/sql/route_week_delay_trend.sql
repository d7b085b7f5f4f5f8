-- Weekly delayed share per route and its change against the route's previous week.
WITH weekly AS (
    SELECT origin_airport, dest_airport, CAST(date_trunc('week', flight_date) AS DATE) AS week_start,
        count(*) AS total_flights,
        count(*) FILTER (WHERE delay_category IN ('minor_delay', 'major_delay')) AS delayed_flights
    FROM ({stage_flights})
    WHERE origin_airport IS NOT NULL AND dest_airport IS NOT NULL AND flight_date IS NOT NULL
    GROUP BY 1, 2, 3
),
shares AS (
    SELECT *, CAST((delayed_flights * 2000 + total_flights) // (2 * total_flights) AS DOUBLE) / 10 AS pct_flights_delayed FROM weekly
)
SELECT *, round(pct_flights_delayed
        - lag(pct_flights_delayed) OVER (PARTITION BY origin_airport, dest_airport ORDER BY week_start), 1)
        AS change_vs_previous_week
FROM shares
