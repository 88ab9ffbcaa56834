"""Streaming jobs over several micro-batches with a restart in the middle.

The message table is cut into four files by receive time, as a broker would
deliver it. Two files are processed, the query stops, two more files arrive
and the query restarts from its checkpoint. The final state must equal the
reference SQL over the whole table: no loss, no double count.
"""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.conftest import data_dir
from venuepulse.plans.oracles import oracle_queries
from venuepulse.plans.tables import Tables
from venuepulse.sources import messages as msg
from venuepulse.sources.sinks import read_batch_partitions, write_batch_partition
from venuepulse.streaming import jobs as live
from venuepulse.streaming import stays as live_stays
from venuepulse.streaming.sources import message_stream

ORACLES = oracle_queries()
BASE = "odd"
PARTS = 4


def _deliver(spark, base, folder, parts):
    """Write the messages of the given receive-time quarters as one file each, in order."""
    # Made-up delivery: the table is small, so one ordered window numbers it into quarters.
    messages = Tables(spark, base).messages
    ranked = messages.withColumn("q", F.ntile(PARTS).over(
        Window.orderBy("received_at", "topic_partition", "message_offset")))
    for q in parts:
        ranked.where(F.col("q") == q).drop("q").coalesce(1).write.parquet(f"{folder}/part-{q}")


def _run_twice(spark, scratch, start_query):
    """Run a query over two quarters, stop, deliver two more and resume from the checkpoint."""
    base = data_dir(BASE)
    inbox = f"{scratch}/inbox"
    checkpoint = f"{scratch}/checkpoint"
    queries = []
    for parts in ((1, 2), (3, 4)):
        _deliver(spark, base, inbox, parts)
        stream = message_stream(spark, f"{inbox}/*", max_files_per_trigger=1)
        query = start_query(stream, checkpoint)
        query.awaitTermination()
        assert query.exception() is None
        queries.append(query)
    return base, queries


def test_unlocated_counts_keep_unknown_venues(spark, scratch_dir):
    target = f"{scratch_dir}/visits"
    venues = Tables(spark, data_dir(BASE)).venues
    base, _ = _run_twice(spark, scratch_dir, lambda s, c: live.venue_visits_stream_job(
        s, venues, target, c, available_now=True, located=False))
    assert_same_rows(live.stored_visit_totals(spark, target, located=False),
                     ORACLES["venue_visits_unlocated_stream_job"], base)


def test_ingest_puts_each_message_in_one_table_once(spark, scratch_dir):
    good, bad = f"{scratch_dir}/checkins", f"{scratch_dir}/quarantine"
    base, _ = _run_twice(spark, scratch_dir, lambda s, c: live.checkin_ingest_stream(
        s, good, bad, c, available_now=True))
    assert_same_rows(read_batch_partitions(spark, good).select(*msg.PARSED_COLUMNS),
                     ORACLES["checkin_ingest_stream"], base)
    assert_same_rows(read_batch_partitions(spark, bad).select("topic_partition", "message_offset", "raw", "reason"),
                     ORACLES["checkin_message_quarantine"], base)


def test_windowed_counts_do_not_depend_on_batches(spark, scratch_dir):
    target = f"{scratch_dir}/windows"
    base, _ = _run_twice(spark, scratch_dir, lambda s, c: live.windowed_venue_visits_stream(
        s, target, c, available_now=True))
    final = live.window_totals(read_batch_partitions(spark, target))
    assert_same_rows(final, ORACLES["windowed_venue_visits_stream"], base)


def test_first_message_state_survives_restart(spark, scratch_dir):
    target = f"{scratch_dir}/first"
    base, _ = _run_twice(spark, scratch_dir, lambda s, c: live.checkin_message_dedup_stream(
        s, target, c, available_now=True))
    final = live.latest_per_key(read_batch_partitions(spark, target), ["checkin_id"]).select(*msg.PARSED_COLUMNS)
    assert_same_rows(final, ORACLES["checkin_message_dedup_stream"], base)


def test_live_stays_equal_batch_stays(spark, scratch_dir):
    target = f"{scratch_dir}/stays"
    base, _ = _run_twice(spark, scratch_dir, lambda s, c: live_stays.user_stays_stream(
        s, target, c, available_now=True))
    final = live_stays.current_stays(spark, target)
    assert_same_rows(final, ORACLES["user_stays_stream"], base)


def test_replayed_batch_overwrites_its_rows(spark, scratch_dir):
    target = f"{scratch_dir}/t"
    rows = spark.createDataFrame([(1, 5), (2, 7)], "venue_id long, visits long")
    write_batch_partition(rows, target, 3)
    write_batch_partition(rows, target, 3)
    write_batch_partition(rows.limit(0), target, 4)
    stored = read_batch_partitions(spark, target)
    assert sorted(map(tuple, stored.collect())) == [(1, 5, 3), (2, 7, 3)]


@pytest.mark.parametrize("k", [50])
def test_heavy_hitters_across_batches(spark, scratch_dir, k):
    target = f"{scratch_dir}/summary"
    base, _ = _run_twice(spark, scratch_dir, lambda s, c: live.heavy_hitter_stream(
        s, target, c, k=k, available_now=True))
    checkins = msg.parse_checkin_messages(Tables(spark, base).messages)
    counts = {r["venue_id"]: r["count"] for r in checkins.groupBy("venue_id").count().collect()}
    total = sum(counts.values())
    got = {r["venue_id"]: r["visits_estimate"] for r in live.read_heavy_hitters(spark, target, k=k).collect()}
    for venue, n in counts.items():
        if n >= 0.01 * total:
            assert venue in got
    for venue, estimate in got.items():
        assert 0 <= counts[venue] - estimate <= total / (k + 1)


def test_static_side_is_read_once(spark):
    base = data_dir(BASE)
    venues = Tables(spark, base).venues.select("venue_id", "latitude")
    static = live.static_dimension(venues)
    checkins = msg.parse_checkin_messages(Tables(spark, base).messages)
    joined = checkins.join(static, "venue_id")
    expect = checkins.join(venues, "venue_id")
    assert joined.count() == expect.count()
    assert static.storageLevel.useMemory


def test_running_totals_survive_restart(spark, scratch_dir):
    target = f"{scratch_dir}/running"
    venues = Tables(spark, data_dir(BASE)).venues
    base, _ = _run_twice(spark, scratch_dir, lambda s, c: live.running_venue_visits_stream(
        s, venues, target, c, available_now=True))
    final = live.latest_per_key(read_batch_partitions(spark, target), ["venue_id"]).select(
        "venue_id", "visits", "latitude", "longitude")
    assert_same_rows(final, ORACLES["running_venue_visits_stream"], base)


def test_group_windows_survive_restart(spark, scratch_dir):
    target = f"{scratch_dir}/groups"
    t = Tables(spark, data_dir(BASE))
    base, _ = _run_twice(spark, scratch_dir, lambda s, c: live.top_venues_by_group_stream(
        s, t.members, t.venues, target, c, available_now=True))
    ranked = live.top_venues_by_group(read_batch_partitions(spark, target))
    assert_same_rows(ranked, ORACLES["top_venues_by_group_stream"], base)


def test_friends_favourites_survive_restart(spark, scratch_dir):
    target = f"{scratch_dir}/favourites"
    friendships = Tables(spark, data_dir(BASE)).friendships
    base, _ = _run_twice(spark, scratch_dir, lambda s, c: live.friends_favourites_stream(
        s, target, c, available_now=True))
    ranked = live.friends_favourites(read_batch_partitions(spark, target), friendships)
    assert_same_rows(ranked, ORACLES["friends_favourites_stream"], base)


def test_file_sink_pushes_each_message_once(spark, scratch_dir):
    target = f"{scratch_dir}/late"
    base, _ = _run_twice(spark, scratch_dir, lambda s, c: live.to_files(
        live.late_messages(msg.parse_checkin_messages(s)), target, c, available_now=True))
    assert_same_rows(spark.read.parquet(target), ORACLES["late_messages"], base)


def test_compacted_logs_read_the_same(spark, scratch_dir):
    from venuepulse.streaming import compaction

    log = f"{scratch_dir}/log"
    snap = f"{scratch_dir}/snapshot"
    rows = [
        (0, [(1, 5), (2, 7)]),
        (1, [(2, 9), (3, 1)]),
        (2, [(1, 6)]),
    ]
    for batch_id, values in rows[:2]:
        write_batch_partition(spark.createDataFrame(values, "venue_id long, visits long"), log, batch_id)
    assert compaction.compact_update_log(spark, log, ["venue_id"], snap) == 1
    write_batch_partition(spark.createDataFrame(rows[2][1], "venue_id long, visits long"), log, 2)
    plain = sorted(map(tuple, compaction.read_update_log(spark, log, ["venue_id"]).collect()))
    compacted = sorted(map(tuple, compaction.read_update_log(spark, log, ["venue_id"], snap).collect()))
    assert plain == compacted == [(1, 6), (2, 9), (3, 1)]
    sums_snap = f"{scratch_dir}/sums"
    assert compaction.compact_batch_sums(spark, log, ["venue_id"], ["visits"], sums_snap) == 2
    assert compaction.compact_batch_sums(spark, log, ["venue_id"], ["visits"], sums_snap) == 2
    summed = sorted(map(tuple, compaction.read_batch_sums(spark, log, ["venue_id"], ["visits"], sums_snap).collect()))
    assert summed == [(1, 11), (2, 16), (3, 1)]


def test_feed_without_checkins_gives_no_rows(spark, scratch_dir):
    """Every live query keeps its columns when all messages are blank."""
    from venuepulse.plans import live as live_plans

    for name in ("members", "venues", "friendships", "ratings"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").write.parquet(f"{scratch_dir}/{name}.parquet")
    blank = spark.read.parquet(f"{data_dir('sf0.001')}/checkin_messages.parquet").limit(20)
    blank.withColumn("payload", F.lit(" \n").cast("binary")).write.parquet(f"{scratch_dir}/checkin_messages.parquet")
    for query in (live_plans.checkin_message_dedup_stream, live_plans.windowed_venue_visits_stream,
                  live_plans.running_venue_visits_stream, live_plans.top_venues_by_group_stream,
                  live_plans.friends_favourites_stream):
        result = query(spark, scratch_dir)
        assert "venue_id" in result.columns
        assert result.count() == 0
