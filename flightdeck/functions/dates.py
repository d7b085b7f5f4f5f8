"""Date and time expressions.

All of them are time-zone independent: business dates are plain DATE values, and the
conversions between load timestamps and UTC calendar days go through epoch
microseconds, so results do not depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-M-d with optional zero padding; the only text form a business date may take.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
_MICROS_PER_DAY = 86_400_000_000


def strict_date(text: Column | str) -> Column:
    """Parse ``yyyy-M-d`` text (surrounding spaces allowed) to DATE; NULL stays NULL.

    Any other text, or an impossible calendar day, fails the job instead of turning into
    NULL, so a malformed feed cannot silently drop rows from Silver.
    """
    text = F.col(text) if isinstance(text, str) else text
    trimmed = F.trim(text)
    return (
        F.when(text.isNull(), F.lit(None).cast("date"))
        .when(trimmed.rlike(DATE_TEXT_PATTERN), trimmed.cast("date"))
        .otherwise(F.raise_error(F.concat(F.lit("unparsable date: '"), text, F.lit("'"))).cast("date"))
    )


def date_key(day: Column | str) -> Column:
    """A DATE as a ``yyyyMMdd`` integer."""
    day = F.col(day) if isinstance(day, str) else day
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def month_start(day: Column | str) -> Column:
    """First day of the month of a DATE."""
    day = F.col(day) if isinstance(day, str) else day
    return F.trunc(day, "month")


def month_number(day: Column | str) -> Column:
    """``yyyyMM`` integer of a DATE; used as the partition column of monthly tables."""
    day = F.col(day) if isinstance(day, str) else day
    return (F.year(day) * 100 + F.month(day)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """Calendar day of a timestamp in UTC."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_midnight(day: Column | str) -> Column:
    """00:00:00 UTC of a DATE, as a TIMESTAMP."""
    day = F.col(day) if isinstance(day, str) else day
    return F.timestamp_micros(F.unix_date(day).cast("long") * F.lit(_MICROS_PER_DAY))


def utc_timestamp(value: str | _dt.datetime) -> Column:
    """A TIMESTAMP literal for an instant given in UTC (``'2026-07-01 00:00:00'``)."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    micros = round((value - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)).total_seconds() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def hours_between(later: Column, earlier: Column) -> Column:
    """Elapsed hours from ``earlier`` to ``later`` as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000.0)
