"""Least squares over the mart against a brute-force fit of the same rows."""

import math

import numpy as np

from flightdeck.jobs import analytics, marts
from tests.conftest import SF

FEATURES = ["avg_temp_c", "precipitation_mm", "avg_wind_speed_kmh", "visibility_km"]


def test_regression_matches_brute_force(spark):
    mart = marts.daily_airport_conditions_plan(spark, SF).select("pct_flights_delayed", *FEATURES).collect()
    rows = [r for r in mart if all(v is not None and math.isfinite(v) for v in r)]
    y = np.array([r[0] for r in rows])
    x = np.column_stack([np.ones(len(rows)), *([r[i] for r in rows] for i in range(1, 5))])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    r2 = 1 - np.sum((y - x @ beta) ** 2) / np.sum((y - y.mean()) ** 2)
    fitted = {r["term"]: r for r in analytics.delay_weather_regression(spark, SF).collect()}
    assert list(fitted) == ["intercept", *FEATURES]
    for term, b in zip(["intercept", *FEATURES], beta):
        assert math.isclose(fitted[term]["coefficient"], b, rel_tol=1e-6, abs_tol=1e-9)
        assert fitted[term]["n_rows"] == len(rows)
        assert math.isclose(fitted[term]["r_squared"], r2, rel_tol=1e-6, abs_tol=1e-12)


def test_regression_recovers_a_known_line(spark):
    from flightdeck.plans.regression import ols

    # Made-up readings with an exact linear relation.
    data = [(2.0 + 3.0 * a - 0.5 * b, float(a), b) for a in range(10) for b in (1.0, 4.0, 9.0)]
    data.append((None, 1.0, 1.0))
    data.append((float("nan"), 2.0, 2.0))
    df = spark.createDataFrame(data, "y double, a double, b double")
    fitted = {r["term"]: r for r in ols(df, "y", ["a", "b"]).collect()}
    assert math.isclose(fitted["intercept"]["coefficient"], 2.0, abs_tol=1e-9)
    assert math.isclose(fitted["a"]["coefficient"], 3.0, abs_tol=1e-9)
    assert math.isclose(fitted["b"]["coefficient"], -0.5, abs_tol=1e-9)
    assert fitted["a"]["n_rows"] == 30 and math.isclose(fitted["a"]["r_squared"], 1.0)
