"""Parsers of delimited text exports: friendships, ratings, venues, friend averages.

Each parser takes a DataFrame with one text line per row (``value``), splits it
on a literal separator with no quoting and strips white space from every field.
A line whose id fields are not integers is bad; other bad fields become null.
``on_error`` chooses what happens to bad lines: ``"drop"`` (the default, so
headers, blank lines and rules vanish and a bad line never fails the job),
``"keep"`` (returned with null ids and the raw text in ``bad_line``) or
``"fail"`` (the job raises if any line is bad).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuepulse.functions import as_id, as_number, clean_text, field, split_fields

ON_ERROR = ("drop", "keep", "fail")


def _finish(lines: DataFrame, line_col: str, columns: Sequence[Column], ids: Sequence[str],
            on_error: str) -> DataFrame:
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}")
    valid = F.lit(True)
    for name in ids:
        valid = valid & F.col(name).isNotNull()
    parsed = lines.select(*columns, F.col(line_col).alias("_line"))
    if on_error == "keep":
        return parsed.withColumn("bad_line", F.when(~valid, F.col("_line"))).drop("_line")
    if on_error == "fail":
        bad = parsed.where(~valid).select("_line").limit(1).collect()
        if bad:
            raise ValueError(f"bad line: {bad[0]['_line']!r}")
    return parsed.where(valid).drop("_line")


def parse_friendship_lines(lines: DataFrame, sep: str = "|", line_col: str = "value",
                           on_error: str = "drop") -> DataFrame:
    """``friend|user`` lines into directed edges (user_id follows friend_id)."""
    parts = split_fields(line_col, sep)
    columns = [as_id(field(parts, 0)).alias("friend_id"), as_id(field(parts, 1)).alias("user_id")]
    return _finish(lines, line_col, columns, ["friend_id", "user_id"], on_error)


def parse_rating_lines(lines: DataFrame, sep: str = "|", line_col: str = "value",
                       on_error: str = "drop") -> DataFrame:
    """``rater|venue|score`` lines; a bad score becomes null, a bad id makes the line bad."""
    parts = split_fields(line_col, sep)
    columns = [as_id(field(parts, 0)).alias("user_id"), as_id(field(parts, 1)).alias("venue_id"),
               as_number(field(parts, 2)).alias("rating")]
    return _finish(lines, line_col, columns, ["user_id", "venue_id"], on_error)


def parse_venue_lines(lines: DataFrame, sep: str = "|", line_col: str = "value",
                      on_error: str = "drop") -> DataFrame:
    """``venue|latitude|longitude|category`` lines into the venue dimension."""
    parts = split_fields(line_col, sep)
    columns = [as_id(field(parts, 0)).alias("venue_id"), as_number(field(parts, 1)).alias("latitude"),
               as_number(field(parts, 2)).alias("longitude"), clean_text(field(parts, 3)).alias("category")]
    return _finish(lines, line_col, columns, ["venue_id"], on_error)


def parse_friend_average_lines(lines: DataFrame, sep: str = ",", line_col: str = "value",
                               on_error: str = "drop") -> DataFrame:
    """Headerless ``user,venue,mean`` lines, as written by the friend-average export."""
    parts = split_fields(line_col, sep)
    columns = [as_id(field(parts, 0)).alias("user_id"), as_id(field(parts, 1)).alias("venue_id"),
               as_number(field(parts, 2)).alias("rating")]
    return _finish(lines, line_col, columns, ["user_id", "venue_id"], on_error)
