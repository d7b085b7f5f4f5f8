-- Raw weather keys missing from Silver when compared as text.
SELECT DISTINCT CAST(obs_date AS VARCHAR) AS key_1, CAST(airport_code AS VARCHAR) AS key_2 FROM weather_rows
EXCEPT
SELECT DISTINCT strftime(observation_date, '%Y-%m-%d'), CAST(airport_code AS VARCHAR) FROM ({stage_weather})
