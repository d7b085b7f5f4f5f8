-- One calendar row per day from 2026-01-01 up to 2031-01-01; Sunday is day 1.
SELECT CAST(d AS DATE) AS date_day, CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key,
    CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month,
    monthname(d) AS month_name, CAST(day(d) AS INTEGER) AS day_of_month,
    CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week, dayname(d) AS day_name, dayofweek(d) IN (0, 6) AS is_weekend
FROM range(DATE '2026-01-01', DATE '2031-01-01', INTERVAL 1 DAY) t(d)
