"""Stores that outlive a run: the check-in archive, folded visit counts and erased accounts."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.conftest import data_dir
from venuepulse import schemas
from venuepulse.__main__ import main
from venuepulse.operators.social import friend_averages
from venuepulse.operators.stays import friends_here
from venuepulse.plans.archive import archive_checkins
from venuepulse.plans.erasure import PERSON_COLUMNS, erase_accounts, outdated_versions, read_people, store_people
from venuepulse.plans.oracles import oracle_queries
from venuepulse.plans.tables import Tables, history_path
from venuepulse.sources.sinks import latest_version, write_batch_partition
from venuepulse.streaming.compaction import fold_old_batches, stored_batches
from venuepulse.streaming.jobs import fold_visits, stored_visit_totals


def _same(left, right):
    return left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


def test_archiving_in_two_nights_equals_one_run(spark, scratch_dir):
    base = data_dir("odd")
    t = Tables(spark, base)
    middle = t.messages.select(F.percentile_approx(F.unix_micros("received_at"), 0.5)).collect()[0][0]
    early = t.messages.where(F.unix_micros("received_at") <= middle)
    archive_checkins(spark, early, t.checkins, scratch_dir)
    history = archive_checkins(spark, t.messages, t.checkins, scratch_dir)
    assert_same_rows(history, oracle_queries()["live_checkins_archive_job"], base)
    writes = latest_version(spark, history_path(scratch_dir))
    again = archive_checkins(spark, t.messages, t.checkins, scratch_dir)
    assert latest_version(spark, history_path(scratch_dir)) == writes == 3
    assert again.count() == history.count()
    # Batch jobs over this folder now read the archive.
    assert Tables(spark, scratch_dir).checkins.count() == history.count()


def test_history_keeps_its_row_and_unusable_messages_are_set_aside(spark, scratch_dir):
    """Made-up messages: a known id, a new id sent twice, one without a time, one that is no check-in."""
    lines = ["1|9|9|0|0|2026-01-05 10:00:00", "2|5|6|||2026-01-05 11:00:00", "2|5|7|||2026-01-05 11:00:00", "3|5|6|||soon", "id|user"]
    messages = spark.createDataFrame([(0, i, line) for i, line in enumerate(lines)], "p int, o long, line string").select(
        F.col("p").alias("topic_partition"), F.col("o").alias("message_offset"), F.timestamp_seconds("o").alias("received_at"),
        F.lit(0).alias("timestamp_type"), F.lit("checkins").alias("topic"), F.lit(None).cast("binary").alias("message_key"),
        F.col("line").cast("binary").alias("payload"))
    old = spark.createDataFrame([(1, 4, 4, None, None, None)] * 2, schemas.CHECKINS)
    history = archive_checkins(spark, messages, old, scratch_dir)
    assert sorted((r["checkin_id"], r["user_id"], r["venue_id"]) for r in history.collect()) == [(1, 4, 4), (2, 5, 6)]
    aside = spark.read.parquet(f"{scratch_dir}/unarchived_messages/version=1")
    assert sorted((r["message_offset"], r["reason"]) for r in aside.collect()) == [(3, "no_time"), (4, "short")]


def test_folding_old_batches_keeps_totals_and_recent_batches(spark, scratch_dir):
    stepwise, at_once = f"{scratch_dir}/stepwise", f"{scratch_dir}/at_once"
    columns = "venue_id long, visits long, latitude double, longitude double"
    fold_old_batches(spark, stepwise, fold_visits, keep=2)  # nothing stored yet
    for batch_id in range(8):
        rows = [(1, 1, float(batch_id), 0.0)] + ([(2, 10, None, None)] if batch_id < 2 else [])
        for target in (stepwise, at_once):
            write_batch_partition(spark.createDataFrame(rows, columns), target, batch_id)
        if batch_id in (3, 4):
            fold_old_batches(spark, stepwise, fold_visits, keep=2)
    before = stored_visit_totals(spark, at_once)
    for target in (stepwise, at_once, at_once):
        fold_old_batches(spark, target, fold_visits, keep=2)
    expect = [(5, 1, 6, 5.0), (1, 2, 20, None), (6, 1, 1, 6.0), (7, 1, 1, 7.0)]
    for target in (stepwise, at_once):
        got = stored_batches(spark, target).select("batch_id", "venue_id", "visits", "latitude").collect()
        assert sorted(map(tuple, got), key=str) == sorted(expect, key=str)
        assert _same(stored_visit_totals(spark, target), before)
    main(["compact", "--visits", at_once, "--keep", "0"])
    assert stored_batches(spark, at_once).count() == 2


def test_erased_accounts_leave_no_row_and_no_influence(spark, scratch_dir):
    t = Tables(spark, data_dir("odd"))
    store_people(t.members, t.friendships, t.ratings, t.checkins, scratch_dir)
    busiest = t.friendships.groupBy("friend_id").count().orderBy(F.desc("count")).limit(1).select(F.col("friend_id").alias("user_id"))
    some = t.members.where("user_id % 20 = 7").select("user_id")
    ids = some.unionByName(busiest).unionByName(spark.createDataFrame([(-5,), (None,)], "user_id long"))
    erase_accounts(spark, busiest, scratch_dir)
    averages = erase_accounts(spark, ids, scratch_dir)
    gone = [r["user_id"] for r in some.unionByName(busiest).collect()]
    for name, table in read_people(spark, scratch_dir).items():
        assert not table.isEmpty()
        for column in PERSON_COLUMNS[name]:
            assert table.where(F.col(column).isin(gone)).isEmpty()
    edges = t.friendships.where(~F.col("friend_id").isin(gone) & ~F.col("user_id").isin(gone))
    expect = friend_averages(edges, t.ratings.where(~F.col("user_id").isin(gone)))
    rounded = [df.select("user_id", "venue_id", F.round("rating", 9)) for df in (averages, expect)]
    assert _same(*rounded)
    erase_accounts(spark, ids, scratch_dir)
    assert outdated_versions(spark, scratch_dir) == [f"{scratch_dir}/version={n}" for n in (1, 2)]


def test_friends_who_are_here(spark):
    """Made-up stays around the edge of a two-hour slot."""
    stays = spark.createDataFrame(
        [(1, 7, 3000, 9000), (2, 7, 8000, 12000), (3, 7, 9000, 10000), (4, 7, 8000, 8100), (2, 8, 12000, 13000), (1, 8, 9000, 12000)],
        "user_id long, venue_id long, s long, e long").select(
        "user_id", "venue_id", F.timestamp_seconds("s").alias("stay_start"), F.timestamp_seconds("e").alias("stay_end"))
    edges = spark.createDataFrame([(1, 2), (1, 2), (2, 1), (2, 2), (1, 3), (2, 3), (2, 4), (4, 2)], "friend_id long, user_id long")
    got = friends_here(stays, edges).select("user_id", F.unix_seconds("arrived_at"), "friend_id", "venue_id", F.unix_seconds("friend_since"))
    # User 1 has left venue 7 when user 3 arrives, and venue 8 when user 2 does.
    assert sorted(map(tuple, got.collect())) == [
        (2, 8000, 1, 7, 3000), (2, 8000, 4, 7, 8000), (3, 9000, 2, 7, 8000), (4, 8000, 2, 7, 8000)]
