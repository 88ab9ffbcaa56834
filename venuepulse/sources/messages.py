"""Check-in messages: decoding, blank filtering, parsing and quarantine.

A payload is one pipe-separated line ``checkin_id|user_id|venue_id|latitude|
longitude|created_at``; further fields are ignored. A message is valid when its
first three fields are integers that fit a bigint. Every function here is a
projection or filter, so it serves a batch table and a stream alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuepulse.functions import as_id, as_number, event_time, field, split_fields

MESSAGE_ID = ["topic_partition", "message_offset"]
PARSED_COLUMNS = [
    "topic_partition", "message_offset", "received_at",
    "checkin_id", "user_id", "venue_id", "latitude", "longitude", "created_at",
]

# Anything but space, tab, carriage return and line feed.
_NOT_BLANK = "[^ \t\r\n]"


def message_text(payload: Column | str = "payload") -> Column:
    """The payload decoded as UTF-8, unchanged."""
    c = F.col(payload) if isinstance(payload, str) else payload
    return c.cast("string")


def drop_blank_messages(messages: DataFrame) -> DataFrame:
    """Messages whose text holds a character other than white space, as ``line``."""
    return (
        messages.select(*MESSAGE_ID, message_text().alias("line"))
        .where(F.col("line").rlike(_NOT_BLANK))
    )


def tag_lines(raw: Column) -> list[Column]:
    """Parsed fields of one check-in text line and ``reason``, null when valid."""
    parts = split_fields(raw, "|")
    ids = [as_id(field(parts, i)) for i in range(3)]
    reason = (
        F.when(~raw.rlike(_NOT_BLANK), F.lit("blank"))
        .when(F.size(parts) < 3, F.lit("short"))
        .when(ids[0].isNull() | ids[1].isNull() | ids[2].isNull(), F.lit("bad_id"))
    )
    return [
        ids[0].alias("checkin_id"),
        ids[1].alias("user_id"),
        ids[2].alias("venue_id"),
        as_number(field(parts, 3)).alias("latitude"),
        as_number(field(parts, 4)).alias("longitude"),
        event_time(field(parts, 5)).alias("created_at"),
        reason.alias("reason"),
    ]


def parse_checkin_lines(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Check-ins from pipe-separated text lines (a file export), bad lines dropped."""
    return (lines.select(*tag_lines(F.col(line_col))).where(F.col("reason").isNull())
            .drop("reason"))


def tag_messages(messages: DataFrame) -> DataFrame:
    """Every message with its parsed fields and a ``reason`` that is null when valid.

    reason, first match wins: ``blank`` (empty or white space only), ``short``
    (fewer than three fields), ``bad_id`` (one of the first three fields is not
    a base-10 integer that fits a bigint; headers land here).
    """
    raw = message_text()
    return messages.select("topic_partition", "message_offset", "received_at", raw.alias("raw"), *tag_lines(raw))


def parse_checkin_messages(messages: DataFrame) -> DataFrame:
    """Typed check-ins, one per valid message; repeated messages stay."""
    return tag_messages(messages).where(F.col("reason").isNull()).select(*PARSED_COLUMNS)


def quarantine_checkin_messages(messages: DataFrame) -> DataFrame:
    """The complement of :func:`parse_checkin_messages`: raw text and reason."""
    return (
        tag_messages(messages).where(F.col("reason").isNotNull())
        .select(*MESSAGE_ID, "raw", "reason")
    )
