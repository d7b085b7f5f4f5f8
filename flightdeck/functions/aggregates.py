"""Aggregate expressions with exact decimal rounding.

Means and sums of readings such as ``12.3`` minutes are computed on DECIMAL values, so a
true mean of ``37.25`` always rounds half-up to ``37.3``; a double sum would give 37.2499..
or 37.2500.. depending on how rows were split across tasks. Groups holding a NaN (or an
infinity) fall back to double arithmetic so the non-finite value propagates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Readings carry a handful of decimals; six places hold them exactly.
_EXACT = "decimal(24,6)"


def _col(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def _finite(value: Column) -> Column:
    return ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))


def _has_non_finite(value: Column) -> Column:
    return F.count(F.when(value.isNotNull() & ~_finite(value), F.lit(1))) > 0


def rounded_mean(column: Column | str, places: int = 1) -> Column:
    """Mean of non-NULL values rounded half-up to ``places``; NULL when there are none."""
    value = _col(column)
    exact = F.avg(F.when(_finite(value), value).cast(_EXACT))
    return F.when(_has_non_finite(value), F.avg(value)).otherwise(F.round(exact, places).cast("double"))


def rounded_sum(column: Column | str, places: int = 2) -> Column:
    """Sum of non-NULL values rounded half-up to ``places``; NULL when there are none."""
    value = _col(column)
    exact = F.sum(F.when(_finite(value), value).cast(_EXACT))
    return F.when(_has_non_finite(value), F.sum(value)).otherwise(F.round(exact, places).cast("double"))


def rounded_share(part: Column, whole: Column, places: int) -> Column:
    """A count as a percentage of another, rounded half-up on its exact value: 23 of 80 is 28.8.

    NULL when ``whole`` is 0 or NULL.
    """
    exact = part.cast("decimal(20,0)") * 100 / whole.cast("decimal(20,0)")
    return F.when(whole != 0, F.round(exact, places).cast("double"))


def count_where(condition: Column) -> Column:
    """Number of rows where ``condition`` is true."""
    return F.count(F.when(condition, F.lit(1)))
