-- Silver weather keys the incremental weather fact never received.
SELECT DISTINCT strftime(observation_date, '%Y-%m-%d') AS key_1, airport_code AS key_2 FROM ({stage_weather})
EXCEPT
SELECT DISTINCT strftime(observation_date, '%Y-%m-%d'), airport_code FROM ({merge_weather_facts})
