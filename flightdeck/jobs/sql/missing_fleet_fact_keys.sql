-- Silver utilization keys the incremental utilization fact never received.
SELECT DISTINCT strftime(flight_date, '%Y-%m-%d') AS key_1, aircraft_key AS key_2, airport_code AS key_3
FROM ({stage_fleet_days})
EXCEPT
SELECT DISTINCT strftime(flight_date, '%Y-%m-%d'), aircraft_key, airport_code FROM ({merge_fleet_facts})
