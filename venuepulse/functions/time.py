"""Time bucketing that is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def hour_of_day(ts: Column) -> Column:
    """UTC hour, 0 to 23."""
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_HOUR)), F.lit(24)).cast("int")


def epoch_bucket(ts: Column, seconds: int) -> Column:
    """Start of the ``seconds``-long bucket holding ``ts``, aligned to 1970-01-01 UTC."""
    micros = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(micros)) * F.lit(micros))


def utc_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC, whatever the session time zone."""
    secs = F.floor(F.unix_micros(ts) / F.lit(1_000_000))
    day = F.date_from_unix_date(F.floor(secs / 86400).cast("int")).cast("string")
    sod = F.pmod(secs, F.lit(86400))

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    return F.concat(day, F.lit(" "), two(F.floor(sod / 3600)), F.lit(":"),
                    two(F.floor(F.pmod(sod, 3600) / 60)), F.lit(":"), two(F.pmod(sod, 60)))


_UNIT_MICROS = {"microsecond": 1, "millisecond": 1_000, "second": 1_000_000, "minute": 60_000_000,
                "hour": 3_600_000_000, "day": 86_400_000_000}


def interval_micros(text: str) -> int:
    """Microseconds of a duration written as ``"<amount> <unit>"``, such as ``"2 hours"``."""
    amount, unit = text.split()
    return int(float(amount) * _UNIT_MICROS[unit.rstrip("s").lower()])
