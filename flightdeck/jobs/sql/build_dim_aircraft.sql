-- The current-state aircraft dimension: the aircraft list as is.
SELECT * FROM aircraft
