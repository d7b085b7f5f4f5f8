"""Column expressions used by the warehouse models (no Python UDFs)."""

from flightdeck.functions.dates import (
    date_key,
    hours_between,
    month_number,
    month_start,
    strict_date,
    utc_date,
    utc_midnight,
    utc_timestamp,
)
from flightdeck.functions.labels import (
    delay_category,
    season,
    severe_conditions,
    severe_weather_flag,
    utilization_level,
)

__all__ = [
    "date_key",
    "delay_category",
    "hours_between",
    "month_number",
    "month_start",
    "season",
    "severe_conditions",
    "severe_weather_flag",
    "strict_date",
    "utc_date",
    "utc_midnight",
    "utc_timestamp",
    "utilization_level",
]
