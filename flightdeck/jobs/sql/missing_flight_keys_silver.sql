-- Raw text-feed flight keys missing from Silver when compared as text.
SELECT DISTINCT fl_date AS key_1, op_carrier AS key_2, op_carrier_fl_num AS key_3, origin AS key_4, dest AS key_5
FROM flight_text_rows
EXCEPT
SELECT DISTINCT strftime(flight_date, '%Y-%m-%d'), carrier_code, flight_number, origin_airport, dest_airport
FROM ({stage_flights_text})
