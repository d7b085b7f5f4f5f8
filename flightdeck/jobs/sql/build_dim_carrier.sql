-- The carrier dimension: the carrier list as is.
SELECT carrier_code, carrier_name, carrier_type FROM carriers
