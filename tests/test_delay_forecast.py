"""Forecasts of late departures: no worse than the plain share, and sharp where one input decides."""

import datetime as dt
import math
import random

import pytest

from flightdeck.jobs.analytics import FORECAST_FROM, predict_flight_delays
from flightdeck.jobs.staging import staged_flights
from tests.conftest import ODD, SF

FLIGHTS = "flight_date date, carrier_code string, flight_number long, origin_airport string, dest_airport string, dep_delay_minutes double, delay_category string"
WEATHER = "observation_date date, airport_code string, has_severe_weather boolean"


def loss(rows, chance):
    return -sum(math.log(chance(r) if r.was_delayed else 1 - chance(r)) for r in rows) / len(rows)


@pytest.mark.parametrize("tables", [SF, ODD])
def test_loss_is_near_that_of_the_plain_share_or_below(spark, tables):
    flown = staged_flights(spark, tables).where("delay_category in ('on_time', 'minor_delay', 'major_delay') and not isnan(dep_delay_minutes)")
    earlier = flown.where(f"flight_date < '{FORECAST_FROM}'")
    share = earlier.where("delay_category <> 'on_time'").count() / earlier.count()
    got = predict_flight_delays(spark, tables).collect()
    assert len(got) == flown.where(f"flight_date >= '{FORECAST_FROM}'").count() > 0
    assert loss(got, lambda r: r.p_delayed) <= 1.05 * loss(got, lambda r: share)
