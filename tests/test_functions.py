"""Column functions and parsers on small hand-made rows, odd ones included."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from venuepulse.functions import as_id, as_number, category_key, clean_text, crowd_tier, event_time, intensity
from venuepulse.sources.lines import (
    parse_friend_average_lines,
    parse_friendship_lines,
    parse_rating_lines,
    parse_venue_lines,
)
from venuepulse.sources.messages import drop_blank_messages, parse_checkin_messages, quarantine_checkin_messages


def _one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_crowd_tier_bounds_are_inclusive(spark):
    totals = [9, 10, 99, 100, 199, 200, 399, 400, 799, 800, None]
    got = [r[0] for r in _one_column(spark, totals, "long").select(crowd_tier(F.col("v"))).collect()]
    assert got == [0, 1, 1, 2, 2, 3, 3, 4, 4, 5, None]


def test_intensity_is_null_when_all_equal(spark):
    df = spark.createDataFrame([(5, 5, 5), (3, 1, 5)], "v long, lo long, hi long")
    got = [r[0] for r in df.select(intensity(F.col("v"), F.col("lo"), F.col("hi"))).collect()]
    assert got == [None, 0.5]


def test_ids_and_numbers(spark):
    df = _one_column(spark, ["007", "+5", "-3", "7.0", "x", "", None, "99999999999999999999", " 4"])
    got = [r[0] for r in df.select(as_id("v")).collect()]
    assert got == [7, 5, -3, None, None, None, None, None, None]
    nums = _one_column(spark, ["1.5", "-122.4", "NaN", "Infinity", "", "1e-5", ".5", "abc"])
    assert [r[0] for r in nums.select(as_number("v")).collect()] == [1.5, -122.4, None, None, None, 1e-5, 0.5, None]


def test_event_time_accepts_two_utc_forms_in_any_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = _one_column(spark, ["2026-01-05 00:00:06", "2026-01-05T00:00:06Z", "2026-01-05T00:00:06",
                                 "2026-01-05", "junk", None])
        got = [r[0] for r in df.select(F.unix_micros(event_time("v"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    expect = int(datetime(2026, 1, 5, 0, 0, 6, tzinfo=timezone.utc).timestamp() * 1_000_000)
    assert got == [expect, expect, None, None, None, None]


def test_category_key_and_clean_text(spark):
    df = _one_column(spark, ["Coffee Shop", "COFFEE SHOP", "coffee shop \t", "  ", None, "Café"])
    assert [r[0] for r in df.select(category_key("v")).collect()] == [
        "coffee shop", "coffee shop", "coffee shop", None, None, "café"]
    assert [r[0] for r in df.select(clean_text("v")).collect()][3:5] == [None, None]


def test_friendship_lines_keep_direction_and_skip_junk(spark):
    lines = _one_column(spark, ["2|1", "\t3 |\t 1 ", "3|1", "friend|user", "", "----", "9|4|x|y", "007|8", "5"])
    got = sorted(tuple(r) for r in parse_friendship_lines(lines.withColumnRenamed("v", "value")).collect())
    assert got == [(2, 1), (3, 1), (3, 1), (7, 8), (9, 4)]


def test_rating_lines_null_bad_scores(spark):
    lines = _one_column(spark, ["2|10|5", "1|30|x", "1|31|", "user|venue|rating", "a|1|2", "3|99|4\n"])
    got = sorted(tuple(r) for r in parse_rating_lines(lines.withColumnRenamed("v", "value")).collect())
    assert got == [(1, 30, None), (1, 31, None), (2, 10, 5.0), (3, 99, 4.0)]


def test_venue_and_average_lines(spark):
    venues = _one_column(spark, ["venue|lat|log|category", "10|37.77|-122.42| Bar ", "11|||", "12|1|2"])
    got = sorted(tuple(r) for r in parse_venue_lines(venues.withColumnRenamed("v", "value")).collect())
    assert got == [(10, 37.77, -122.42, "Bar"), (11, None, None, None), (12, 1.0, 2.0, None)]
    averages = _one_column(spark, ["1,10,3.6666666666666665", "2,30,", "x,1,1"])
    got = sorted(tuple(r) for r in parse_friend_average_lines(averages.withColumnRenamed("v", "value")).collect())
    assert got == [(1, 10, 3.6666666666666665), (2, 30, None)]


# Made-up message payloads with the defects the live feed carries.
PAYLOADS = [
    "1|0007|10|37.7|-122.4|2026-01-05 00:00:00\n",
    " 2 |\t3\t| 10 ||| 2026-01-05T00:00:04Z ",
    "3|3|99|x|y|not a time|ios|7.1",
    "",
    " \t\r\n",
    "id|user_id|venue_id|latitude|longitude|created_at",
    "4|5",
    "5|6|abc|1|2|2026-01-05 00:00:00",
    "-------",
    "6|7|99999999999999999999",
]


def _messages(spark):
    rows = [(0, i, datetime(2026, 1, 5, tzinfo=timezone.utc), 0, "checkins", None, p.encode())
            for i, p in enumerate(PAYLOADS)]
    return spark.createDataFrame(rows, "topic_partition int, message_offset long, received_at timestamp, "
                                       "timestamp_type int, topic string, message_key binary, payload binary")


def test_message_parsing_and_quarantine_cover_every_message_once(spark):
    messages = _messages(spark)
    parsed = {r["message_offset"]: r for r in parse_checkin_messages(messages).collect()}
    bad = {r["message_offset"]: r["reason"] for r in quarantine_checkin_messages(messages).collect()}
    assert set(parsed) == {0, 1, 2}
    assert set(parsed) | set(bad) == set(range(len(PAYLOADS)))
    assert not set(parsed) & set(bad)
    assert bad == {3: "blank", 4: "blank", 5: "bad_id", 6: "short", 7: "bad_id", 8: "short", 9: "bad_id"}
    assert parsed[0]["user_id"] == 7 and parsed[0]["latitude"] == 37.7
    assert parsed[1]["checkin_id"] == 2 and parsed[1]["latitude"] is None
    assert parsed[1]["created_at"] == parsed[0]["created_at"].replace(second=4)
    assert parsed[2]["latitude"] is None and parsed[2]["created_at"] is None


def test_blank_messages_are_dropped_with_text_unchanged(spark):
    lines = {r["message_offset"]: r["line"] for r in drop_blank_messages(_messages(spark)).collect()}
    assert 3 not in lines and 4 not in lines
    assert lines[0] == PAYLOADS[0]


def test_checkin_text_lines_parse_like_messages(spark):
    from venuepulse.sources.messages import parse_checkin_lines

    lines = spark.createDataFrame([(p,) for p in PAYLOADS], "value string")
    got = sorted(r["checkin_id"] for r in parse_checkin_lines(lines).collect())
    assert got == [1, 2, 3]


def test_keyed_aggregates(spark):
    from venuepulse.operators.aggregates import keyed_means, reduce_by_key

    df = spark.createDataFrame([(1, 5, 2.0), (1, 3, 4.0), (2, 9, None)], "k long, c long, m double")
    assert sorted(map(tuple, reduce_by_key(df, "k", "c", "m").collect())) == [(1, 3, 6.0), (2, 9, None)]
    means = {r["k"]: r for r in keyed_means(df, "k", ["c"], ["m"]).collect()}
    assert means[1]["m_mean"] == 3.0 and means[1]["m_count"] == 2 and means[2]["m_mean"] is None


def test_conform_renames_and_casts(spark):
    from venuepulse import schemas
    from venuepulse.sources.tables import conform

    raw = spark.createDataFrame([("7", "10", 3.5)], "user_id string, venue_id string, `avg(rating)` double")
    out = conform(raw, schemas.FRIEND_AVERAGES, {"avg(rating)": "rating"})
    assert out.schema == schemas.FRIEND_AVERAGES and tuple(out.collect()[0]) == (7, 10, 3.5)


def test_ingest_time_formats_a_fixed_clock(spark):
    from venuepulse.functions.text import ingest_time

    df = spark.createDataFrame([(datetime(2026, 1, 5, 1, 2, 3, tzinfo=timezone.utc),)], "t timestamp")
    assert df.select(ingest_time(F.col("t"))).collect()[0][0] == "2026-01-05 01:02:03"


def test_line_parsers_keep_or_fail_on_bad_lines(spark):
    import pytest

    lines = spark.createDataFrame([("2|1",), ("friend|user",)], "value string")
    kept = sorted((r["friend_id"], r["bad_line"]) for r in parse_friendship_lines(lines, on_error="keep").collect()
                  if r["bad_line"] is not None)
    assert kept == [(None, "friend|user")]
    with pytest.raises(ValueError, match="friend\\\\|user"):
        parse_friendship_lines(lines, on_error="fail")
    good = spark.createDataFrame([("2|1",)], "value string")
    assert parse_friendship_lines(good, on_error="fail").count() == 1


def test_local_session_without_a_checkpoint_folder_gets_one():
    from venuepulse import session as sessions

    class Conf:
        def get(self, key, default=None):
            return default

    class Context:
        master = "local[2]"
        applicationId = "made-up-app"

        def __init__(self):
            self.dir = None

        def getCheckpointDir(self):
            return self.dir

        def setCheckpointDir(self, path):
            self.dir = path

    class Session:
        conf = Conf()
        sparkContext = Context()

    fake = Session()
    first = sessions.checkpoint_root(fake)
    assert first and fake.sparkContext.dir == first
    fake.sparkContext.dir = None
    assert sessions.checkpoint_root(fake) == first
    fake.sparkContext.master = "spark://cluster:7077"
    fake.sparkContext.applicationId = "another-made-up-app"
    with pytest.raises(RuntimeError):
        sessions.checkpoint_root(fake)
