-- Rows per feed by whole days between business date and the UTC load day.
WITH lags AS (
    SELECT 'flights' AS feed, CAST(date_diff('day', CAST(trim(fl_date) AS DATE), CAST(_ingested_at AS DATE)) AS INTEGER) AS lag_days
    FROM flight_rows WHERE fl_date IS NOT NULL
    UNION ALL
    SELECT 'weather', CAST(date_diff('day', CAST(trim(obs_date) AS DATE), CAST(_ingested_at AS DATE)) AS INTEGER)
    FROM weather_rows WHERE obs_date IS NOT NULL
    UNION ALL
    SELECT 'fleet', CAST(date_diff('day', CAST(trim(fl_date) AS DATE), CAST(_ingested_at AS DATE)) AS INTEGER)
    FROM fleet_days WHERE fl_date IS NOT NULL
)
SELECT feed, lag_days, count(*) AS row_count,
    CAST((count(*) * 20000 + sum(count(*)) OVER (PARTITION BY feed)) // (2 * sum(count(*)) OVER (PARTITION BY feed)) AS DOUBLE) / 100 AS share_pct
FROM lags GROUP BY 1, 2
