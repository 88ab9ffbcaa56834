"""Text fields: literal splitting, white-space stripping and safe casts."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from venuepulse.functions.time import utc_text

# White space stripped from every field: space, tab, carriage return, line feed.
WHITE_SPACE = " \t\r\n"

_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_SPACE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding spaces, tabs, CR and LF; inner text is unchanged."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def split_fields(line: Column | str, sep: str) -> Column:
    """Split on a literal separator with no quoting; trailing empty fields are kept."""
    return F.split(_col(line), re.escape(sep), -1)


def field(parts: Column, i: int) -> Column:
    """Field ``i`` (zero-based) of a split line, stripped; null when absent."""
    return strip_ws(F.get(parts, i))


def as_id(c: Column | str) -> Column:
    """A base-10 integer that fits a bigint (leading zeros allowed), else null."""
    c = _col(c)
    return F.when(c.rlike(_INTEGER), c.try_cast("long"))


def as_number(c: Column | str) -> Column:
    """A decimal number as a double; null when empty, NaN, infinite or not a number."""
    c = _col(c)
    return F.when(c.rlike(_DECIMAL), c.try_cast("double"))


def event_time(c: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-ddTHH:mm:ssZ``, both UTC.

    The result does not depend on the session time zone; any other text is null.
    """
    c = _col(c)
    utc_text = (
        F.when(c.rlike(_SPACE_TIME), F.concat(c, F.lit("Z")))
        .when(c.rlike(_ISO_TIME), F.regexp_replace(c, "T", " "))
    )
    return F.try_to_timestamp(utc_text, F.lit("yyyy-MM-dd HH:mm:ssX"))


def clean_text(c: Column | str) -> Column:
    """Stripped text, with empty text becoming null."""
    s = strip_ws(c)
    return F.when(s != "", s)


def category_key(c: Column | str) -> Column:
    """Normalised category: stripped and lower-cased, null for null or empty."""
    return F.lower(clean_text(c))


def ingest_time(clock: Column | None = None) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC of ``clock`` (default: the query's current time)."""
    return utc_text(F.current_timestamp() if clock is None else clock)
