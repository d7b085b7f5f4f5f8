"""Declared schemas of every table the warehouse reads or writes.

Reading with a declared schema (instead of inferring one) keeps Bronze fixed, lets
Spark prune columns at the Parquet scan, and makes a drifting landing file fail
loudly rather than silently change a column type.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LINEAGE = ["_ingested_at", "_source_file"]


def _schema(*fields: tuple[str, object], comments: dict[str, str] | None = None) -> StructType:
    comments = comments or {}
    return StructType(
        [
            StructField(name, dtype, True, {"comment": comments[name]} if name in comments else {})
            for name, dtype in fields
        ]
    )


_LINEAGE_FIELDS = (("_ingested_at", TimestampType()), ("_source_file", StringType()))
_LINEAGE_COMMENTS = {
    "_ingested_at": "Time of the load that appended the row",
    "_source_file": "Landing file the row was read from",
}

# Bronze: the three feeds as appended by the loader.
FLIGHT_DATA_FIELDS = (
    ("fl_date", StringType()),
    ("op_carrier", StringType()),
    ("op_carrier_fl_num", LongType()),
    ("origin", StringType()),
    ("dest", StringType()),
    ("dep_delay", DoubleType()),
    ("arr_delay", DoubleType()),
    ("cancelled", LongType()),
)
FLIGHT_ROWS = _schema(
    *FLIGHT_DATA_FIELDS,
    *_LINEAGE_FIELDS,
    comments={
        "fl_date": "Flight date as yyyy-MM-dd text",
        "op_carrier": "Operating carrier code",
        "op_carrier_fl_num": "Flight number",
        "origin": "Origin airport code",
        "dest": "Destination airport code",
        "dep_delay": "Departure delay in minutes, negative when early",
        "arr_delay": "Arrival delay in minutes, negative when early",
        "cancelled": "1 when cancelled, else 0",
        **_LINEAGE_COMMENTS,
    },
)
FLIGHT_TEXT_ROWS = _schema(
    *((name, StringType()) for name, _ in FLIGHT_DATA_FIELDS), *_LINEAGE_FIELDS, comments=_LINEAGE_COMMENTS
)

WEATHER_DATA_FIELDS = (
    ("obs_date", StringType()),
    ("airport_code", StringType()),
    ("avg_temp_c", DoubleType()),
    ("precipitation_mm", DoubleType()),
    ("avg_wind_speed_kmh", DoubleType()),
    ("visibility_km", DoubleType()),
    ("has_severe_weather", LongType()),
)
WEATHER_ROWS = _schema(
    *WEATHER_DATA_FIELDS,
    *_LINEAGE_FIELDS,
    comments={
        "obs_date": "Observation date as yyyy-MM-dd text",
        "airport_code": "Observed airport",
        "avg_temp_c": "Mean temperature, Celsius",
        "precipitation_mm": "Precipitation, millimetres",
        "avg_wind_speed_kmh": "Mean wind speed, km/h",
        "visibility_km": "Visibility, kilometres",
        "has_severe_weather": "1 when severe, else 0",
        **_LINEAGE_COMMENTS,
    },
)

FLEET_DATA_FIELDS = (
    ("fl_date", StringType()),
    ("aircraft_key", StringType()),
    ("airport_code", StringType()),
    ("operational_status", StringType()),
    ("is_scheduled_day", IntegerType()),
    ("scheduled_flight_count", IntegerType()),
    ("completed_flight_count", IntegerType()),
    ("cancelled_flight_count", IntegerType()),
    ("block_hours", DoubleType()),
    ("flight_hours", DoubleType()),
    ("total_distance_km", IntegerType()),
    ("total_passengers_carried", IntegerType()),
    ("available_seat_kilometers", LongType()),
    ("revenue_passenger_kilometers", LongType()),
)
FLEET_DAYS = _schema(
    *FLEET_DATA_FIELDS,
    *_LINEAGE_FIELDS,
    comments={
        "fl_date": "Operation date as yyyy-MM-dd text",
        "aircraft_key": "Tail number",
        "airport_code": "Base airport of the day",
        "operational_status": "Active, Maintenance or Retired",
        "is_scheduled_day": "1 when the aircraft was scheduled to fly",
        "block_hours": "Gate-to-gate hours",
        "available_seat_kilometers": "Seats offered times kilometres flown",
        "revenue_passenger_kilometers": "Passengers carried times kilometres flown",
        **_LINEAGE_COMMENTS,
    },
)
# The six utilization counts that arrive as 64-bit integers and are narrowed on load.
FLEET_NARROWED_COLUMNS = (
    "is_scheduled_day",
    "scheduled_flight_count",
    "completed_flight_count",
    "cancelled_flight_count",
    "total_distance_km",
    "total_passengers_carried",
)

# Seeds.
AIRPORTS = _schema(
    ("airport_code", StringType()),
    ("airport_name", StringType()),
    ("city", StringType()),
    ("state", StringType()),
    ("country", StringType()),
    ("timezone", StringType()),
)
CARRIERS = _schema(("carrier_code", StringType()), ("carrier_name", StringType()), ("carrier_type", StringType()))
AIRCRAFT_FIELDS = (
    ("tail_number", StringType()),
    ("serial_number", StringType()),
    ("manufacturer", StringType()),
    ("model", StringType()),
    ("variant", StringType()),
    ("body_type", StringType()),
    ("icao_code", StringType()),
    ("iata_code", StringType()),
    ("manufacture_year", IntegerType()),
    ("delivery_date", DateType()),
    ("total_seat_capacity", IntegerType()),
    ("first_class_seats", IntegerType()),
    ("business_class_seats", IntegerType()),
    ("economy_class_seats", IntegerType()),
    ("max_takeoff_weight_kg", IntegerType()),
    ("range_km", IntegerType()),
    ("operator_airline", StringType()),
    ("status", StringType()),
)
AIRCRAFT = _schema(*AIRCRAFT_FIELDS)
AIRCRAFT_COLUMNS = [name for name, _ in AIRCRAFT_FIELDS]
AIRCRAFT_STATES = _schema(("taken_at", TimestampType()), *AIRCRAFT_FIELDS)

TABLES: dict[str, StructType] = {
    "flight_rows": FLIGHT_ROWS,
    "flight_text_rows": FLIGHT_TEXT_ROWS,
    "weather_rows": WEATHER_ROWS,
    "fleet_days": FLEET_DAYS,
    "station_fleet_days": FLEET_DAYS,
    "airports": AIRPORTS,
    "carriers": CARRIERS,
    "aircraft": AIRCRAFT,
    "aircraft_states": AIRCRAFT_STATES,
}

# Landing files: upper-case names and 64-bit integers, as the feed producers write them.
FLIGHT_LANDING = StructType(
    [
        StructField("FL_DATE", StringType()),
        StructField("OP_CARRIER", StringType()),
        StructField("OP_FL_NUM", LongType()),
        StructField("ORIGIN", StringType()),
        StructField("DEST", StringType()),
        StructField("DEP_DELAY", DoubleType()),
        StructField("ARR_DELAY", DoubleType()),
        StructField("CANCELLED", LongType()),
    ]
)
WEATHER_LANDING = StructType([StructField(n.upper(), t) for n, t in WEATHER_DATA_FIELDS])
FLEET_LANDING = StructType(
    [StructField(n.upper(), LongType() if n in FLEET_NARROWED_COLUMNS else t) for n, t in FLEET_DATA_FIELDS]
)

# Silver and Gold column orders.
STG_FLIGHTS_COLUMNS = [
    "flight_date",
    "carrier_code",
    "flight_number",
    "origin_airport",
    "dest_airport",
    "dep_delay_minutes",
    "arr_delay_minutes",
    "is_cancelled",
    "delay_category",
    "_ingested_at",
    "_source_file",
]
FLIGHT_KEY = ["flight_date", "carrier_code", "flight_number", "origin_airport", "dest_airport"]
# The same key as the raw feed spells it.
FLIGHT_RAW_KEY = ["fl_date", "op_carrier", "op_carrier_fl_num", "origin", "dest"]
STG_WEATHER_COLUMNS = [
    "observation_date",
    "airport_code",
    "avg_temp_c",
    "precipitation_mm",
    "avg_wind_speed_kmh",
    "visibility_km",
    "has_severe_weather",
    "season",
    "_ingested_at",
    "_source_file",
]
WEATHER_KEY = ["observation_date", "airport_code"]
STG_FLEET_COLUMNS = [
    "flight_date",
    "aircraft_key",
    "airport_code",
    "operational_status",
    "is_scheduled_day",
    "scheduled_flight_count",
    "completed_flight_count",
    "cancelled_flight_count",
    "block_hours",
    "flight_hours",
    "total_distance_km",
    "total_passengers_carried",
    "available_seat_kilometers",
    "revenue_passenger_kilometers",
    "utilization_level",
    "_ingested_at",
    "_source_file",
]
FLEET_KEY = ["flight_date", "aircraft_key", "airport_code"]

FACT_FLIGHT_COLUMNS = ["date_key"] + STG_FLIGHTS_COLUMNS[:-1]
FACT_WEATHER_COLUMNS = ["date_key"] + STG_WEATHER_COLUMNS[:-2]
FACT_FLEET_COLUMNS = ["date_key"] + STG_FLEET_COLUMNS[:-2]

MART_COLUMNS = [
    "date_key",
    "airport_code",
    "total_flights",
    "cancelled_flights",
    "avg_dep_delay_minutes",
    "avg_arr_delay_minutes",
    "major_delay_flights",
    "pct_flights_delayed",
    "avg_temp_c",
    "precipitation_mm",
    "avg_wind_speed_kmh",
    "visibility_km",
    "has_severe_weather",
    "season",
    "aircraft_present_count",
    "total_completed_flights",
    "heavy_use_aircraft_count",
    "avg_block_hours",
]

DIM_DATE = StructType(
    [
        StructField("date_day", DateType()),
        StructField("date_key", IntegerType()),
        StructField("year", IntegerType()),
        StructField("quarter", IntegerType()),
        StructField("month", IntegerType()),
        StructField("month_name", StringType()),
        StructField("day_of_month", IntegerType()),
        StructField("day_of_week", IntegerType()),
        StructField("day_name", StringType()),
        StructField("is_weekend", BooleanType()),
    ]
)
