"""Scalar column expressions.

All of them are compositions of ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none evaluates Python per row.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

_UNITS_US = {
    "us": 1, "microsecond": 1, "ms": 1_000, "millisecond": 1_000,
    "s": 1_000_000, "second": 1_000_000, "m": 60_000_000, "minute": 60_000_000,
    "h": 3_600_000_000, "hour": 3_600_000_000, "d": MICROS_PER_DAY, "day": MICROS_PER_DAY,
    "w": 7 * MICROS_PER_DAY, "week": 7 * MICROS_PER_DAY,
}


def parse_duration_us(value: str | int | dt.timedelta) -> int:
    """Microseconds in a duration such as ``"30 days"``, ``"15 minutes"`` or a timedelta."""
    if isinstance(value, dt.timedelta):
        return int(value / dt.timedelta(microseconds=1))
    if isinstance(value, int):
        return value
    m = re.fullmatch(r"\s*(\d+)\s*([a-zA-Z]+?)s?\s*", value)
    if not m or m.group(2).lower() not in _UNITS_US:
        raise ValueError(f"cannot read duration {value!r}")
    return int(m.group(1)) * _UNITS_US[m.group(2).lower()]


def as_utc_timestamp_literal(value: str | dt.datetime) -> Column:
    """A timestamp literal for an instant given in UTC, whatever the session zone."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = (value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def is_finite(c: Column | str) -> Column:
    """True for a value that is neither NULL nor NaN."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~F.isnan(c)


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, independent of the session zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def day_end(day: Column | str) -> Column:
    """The midnight (UTC) that ends a calendar date."""
    day = F.col(day) if isinstance(day, str) else day
    return F.timestamp_micros((F.unix_date(day).cast("long") + 1) * F.lit(MICROS_PER_DAY))


def label_by_cut(amount: Column | str, cut: float = 135.0) -> Column:
    """1 when the amount is strictly above ``cut``, 0 otherwise (NaN gives 0), NULL stays NULL."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return (F.when(amount.isNull(), F.lit(None))
            .when(F.isnan(amount), F.lit(0))
            .when(amount > F.lit(cut), F.lit(1))
            .otherwise(F.lit(0))).cast("int")


def rule_prediction(score: Column | str, threshold: Column | float) -> Column:
    """1 when ``score >= threshold`` (inclusive); a NULL or NaN score gives 0.

    Spark orders NaN above every number, so NaN is excluded explicitly.
    """
    score = F.col(score) if isinstance(score, str) else score
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return F.when(is_finite(score) & (score >= t), F.lit(1)).otherwise(F.lit(0)).cast("int")


def md5_bucket(key: Column | str, buckets: int = 100) -> Column:
    """Stable traffic bucket: the first 8 hex digits of MD5(UTF-8 key) as an
    unsigned integer, modulo ``buckets``."""
    key = F.col(key) if isinstance(key, str) else key
    head = F.conv(F.substring(F.md5(F.encode(key, "UTF-8")), 1, 8), 16, 10).cast("long")
    return F.pmod(head, F.lit(buckets)).cast("int")
