-- The clustered rewrite holds exactly the raw utilization rows.
SELECT * FROM fleet_days
