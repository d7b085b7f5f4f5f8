-- Per day and route: arrival delay explained by late departures, and origins ranked by what they spread.
WITH flown AS (
    SELECT flight_date, origin_airport AS o, dest_airport AS d,
        CAST(greatest(arr_delay_minutes, 0) * 10000 AS HUGEINT) AS late,
        CAST(greatest(least(dep_delay_minutes, arr_delay_minutes), 0) * 10000 AS HUGEINT) AS explained
    FROM ({stage_flights})
    WHERE is_cancelled IS DISTINCT FROM true AND flight_date IS NOT NULL AND origin_airport IS NOT NULL AND dest_airport IS NOT NULL
        AND NOT isnan(dep_delay_minutes) AND NOT isnan(arr_delay_minutes)
),
into_dest AS (SELECT flight_date, d, sum(late) AS late FROM flown GROUP BY ALL),
from_origin AS (SELECT flight_date, o, (sum(explained) + 500) // 1000 AS spread FROM flown GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY flight_date ORDER BY spread DESC, o) AS origin_rank FROM from_origin)
SELECT flight_date, o AS origin_airport, d AS dest_airport,
    CAST((sum(explained) + 500) // 1000 AS DOUBLE) / 10 AS explained_minutes,
    CAST((any_value(i.late) + 500) // 1000 AS DOUBLE) / 10 AS dest_late_minutes,
    CASE WHEN any_value(i.late) > 0 THEN CAST(sum(explained) AS DOUBLE) / CAST(any_value(i.late) AS DOUBLE) * 100 END AS explained_pct,
    CAST(any_value(spread) AS DOUBLE) / 10 AS origin_spread_minutes,
    CAST(any_value(origin_rank) AS INTEGER) AS origin_rank
FROM flown JOIN into_dest i USING (flight_date, d) JOIN ranked USING (flight_date, o)
GROUP BY flight_date, o, d
