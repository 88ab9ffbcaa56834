"""Queries without exact SQL: bounds, brute-force checks, round trips and reruns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from venuepulse.operators import sketches, social, stays
from venuepulse.plans import jobs, live, queries
from venuepulse.plans.tables import Tables
from venuepulse.sources import keyed
from venuepulse.sources import messages as msg
from venuepulse.sources.sinks import read_latest

BASE = "odd"


def test_daily_active_users_estimates_within_two_percent(spark):
    base = data_dir(BASE)
    exact = {r["day"]: r["users"] for r in queries.daily_active_users(spark, base).collect()}
    approx = {r["day"]: r["users_estimate"] for r in queries.daily_active_users_approx(spark, base).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[d] - exact[d]) <= 0.02 * exact[d] for d in exact)


def test_distinct_visitor_estimates(spark):
    base = data_dir(BASE)
    exact = {r["venue_id"]: r["visitors"] for r in queries.venue_distinct_visitors(spark, base).collect()}
    approx = {r["venue_id"]: r["visitors_estimate"]
              for r in queries.venue_distinct_visitors_approx(spark, base).collect()}
    assert set(exact) == set(approx)
    for venue, n in exact.items():
        if n <= 100:
            assert approx[venue] == n
        assert abs(approx[venue] - n) <= 0.05 * n


def test_distinct_visitor_sketch_path_for_busy_venues(spark):
    # Made-up check-ins: one venue with 5,000 distinct users forces the sketch path.
    rows = spark.range(5000).select(F.col("id").alias("user_id"), F.lit(1).cast("long").alias("venue_id"))
    got = sketches.venue_distinct_visitors_approx(rows).collect()[0]["visitors_estimate"]
    assert abs(got - 5000) <= 250


def test_stay_length_quantiles_are_ranked_lengths(spark):
    base = data_dir(BASE)
    all_stays = queries.user_stays(spark, base)
    lengths = all_stays.select("venue_id", (F.unix_seconds("stay_end") - F.unix_seconds("stay_start")).alias("s"))
    by_venue: dict[int, list[int]] = {}
    for r in lengths.collect():
        by_venue.setdefault(r["venue_id"], []).append(r["s"])
    got = {r["venue_id"]: r for r in stays.stay_length_quantiles(all_stays).collect()}
    assert set(got) == set(by_venue)
    for venue, values in by_venue.items():
        values.sort()
        n = len(values)
        assert got[venue]["stays"] == n
        for q, col in ((0.5, "p50_seconds"), (0.9, "p90_seconds")):
            value = got[venue][col]
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, f"{value} is not a stay length of venue {venue}"
            assert min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1)


def test_heavy_hitters_meet_their_bounds(spark):
    base = data_dir(BASE)
    checkins = msg.parse_checkin_messages(Tables(spark, base).messages)
    counts = {r["venue_id"]: r["count"] for r in checkins.groupBy("venue_id").count().collect()}
    total = sum(counts.values())
    got = {r["venue_id"]: r["visits_estimate"] for r in live.heavy_hitter_venues_approx(spark, base).collect()}
    for venue, n in counts.items():
        if n >= 0.01 * total:
            assert venue in got
        if n < 0.005 * total:
            assert venue not in got
    for venue, estimate in got.items():
        assert abs(estimate - counts[venue]) <= 0.001 * total


def test_frequent_items_merge_is_bounded(spark):
    # Made-up counts: 50 keys, a summary of 10 keys.
    counts = spark.createDataFrame([(k, 100 - k) for k in range(50)], "key long, count long")
    merged = {r["key"]: r["count"] for r in sketches.merge_frequent_items(None, counts, 10).collect()}
    total = sum(100 - k for k in range(50))
    assert len(merged) <= 10
    for k, c in merged.items():
        assert 0 <= (100 - k) - c <= total / 11


def _components(edges):
    parent: dict[int, int] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a != b:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups: dict[int, list[int]] = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


def test_friend_circles_match_union_find(spark):
    base = data_dir(BASE)
    edges = [(r["friend_id"], r["user_id"]) for r in Tables(spark, base).friendships.collect()]
    expect = _components(edges)
    got = {r["user_id"]: (r["circle_id"], r["circle_size"]) for r in queries.friend_circles(spark, base).collect()}
    assert got == expect


def test_replayed_messages_parse_back_to_the_checkins(spark):
    base = data_dir(BASE)
    payloads = queries.checkin_replay_job(spark, base)
    assert payloads.where(~F.col("payload").rlike(r"\S")).count() == 0
    assert payloads.where(F.col("payload").endswith("|")).count() == 0
    wrapped = payloads.select(F.lit(0).alias("topic_partition"), F.monotonically_increasing_id().alias("message_offset"),
                              F.current_timestamp().alias("received_at"), F.encode("payload", "UTF-8").alias("payload"))
    back = msg.parse_checkin_messages(wrapped).select("checkin_id", "user_id", "venue_id", "latitude", "longitude",
                                                      "created_at")
    original = Tables(spark, base).checkins
    assert back.exceptAll(original).count() == 0
    assert original.exceptAll(back).count() == 0


def test_batch_job_rerun_changes_nothing(spark, scratch_dir):
    base = data_dir("sf0.001")
    t = Tables(spark, base)
    out = jobs.FriendRatingOutputs.under(scratch_dir)
    first = jobs.friend_ratings_batch_job(spark, t.path("friendships"), t.path("ratings"), out)
    first_rows = first.collect()
    second = jobs.friend_ratings_batch_job(spark, t.path("friendships"), t.path("ratings"), out)
    assert sorted(map(tuple, second.collect())) == sorted(map(tuple, first_rows))
    detail = read_latest(spark, out.detail)
    assert detail.count() == queries.friend_rating_rows(spark, base).count()
    exported = jobs.read_friend_average_export(spark, out.export)
    assert exported.exceptAll(second).count() == 0 and second.exceptAll(exported).count() == 0


def test_upsert_replaces_keys_and_rewrites_only_their_buckets(spark, scratch_dir):
    target = f"{scratch_dir}/keyed"

    def rows(pairs):
        return spark.createDataFrame(pairs, "k long, v string")

    def files():
        return set(keyed.read_keyed(spark, target, "k long, v string").inputFiles())

    keyed.upsert(rows([(i, "old") for i in range(200)]), target, ["k"], buckets=8)
    before = files()
    keyed.upsert(rows([(3, "new"), (None, "none")]), target, ["k"])
    wanted = {i: "old" for i in range(200)} | {3: "new", None: "none"}
    assert dict(map(tuple, keyed.read_keyed(spark, target, "k long, v string").collect())) == wanted
    assert len(before & files()) >= len(before) - 2 and before != files()
    # A write that died before its commit is never read.
    rows([(5, "lost")]).withColumn("bucket", F.lit(0)).write.partitionBy("bucket").parquet(f"{target}/version=3")
    keyed.upsert(rows([]), target, ["k"])
    keyed.upsert(rows([(4, "new"), (None, "other")]), target, ["k"])
    wanted |= {4: "new", None: "other"}
    assert dict(map(tuple, keyed.read_keyed(spark, target, "k long, v string").collect())) == wanted
    assert keyed.read_keyed(spark, f"{scratch_dir}/nothing", "k long, v string").isEmpty()


def test_incremental_averages_rerun_and_match_full(spark, scratch_dir):
    base = data_dir("sf0.001")
    t = Tables(spark, base)
    store = jobs.IncrementalAverages.under(scratch_dir)
    # The second delivery also holds ratings given long before the first one's newest.
    first, second = (t.ratings.where(F.abs(F.xxhash64("user_id", "venue_id")) % 2 == part) for part in (0, 1))
    jobs.update_friend_averages(spark, t.friendships, first, store, delivery=1)
    once = jobs.update_friend_averages(spark, t.friendships, second, store, delivery=2)
    twice = jobs.update_friend_averages(spark, t.friendships, second, store, delivery=2)
    full = social.friend_averages(t.friendships, t.ratings)

    def rows(df):
        return sorted((r["user_id"], r["venue_id"], None if r["rating"] is None else round(r["rating"], 9))
                      for r in df.collect())

    assert rows(once) == rows(full)
    assert rows(twice) == rows(full)


def test_current_ratings_merge_is_idempotent(spark, scratch_dir):
    base = data_dir("sf0.001")
    ratings = Tables(spark, base).ratings
    target = f"{scratch_dir}/current"
    once = sorted(map(tuple, jobs.merge_current_ratings(spark, ratings, target).collect()))
    again = sorted(map(tuple, jobs.merge_current_ratings(spark, ratings, target).collect()))
    assert once == again


@pytest.mark.parametrize("n", [20, 5])
def test_preview_positions(spark, n):
    got = queries.checkin_preview(spark, data_dir(BASE), n).collect()
    assert [r["position"] for r in got] == list(range(1, n + 1))


def test_uncommitted_versions_are_skipped_and_never_read(spark, scratch_dir):
    from venuepulse.sources.sinks import latest_version, write_version

    target = f"{scratch_dir}/t"
    write_version(spark.createDataFrame([(1,)], "v long"), target)
    # Made-up leftover of a write that died before committing version 2.
    spark.createDataFrame([(99,)], "v long").write.parquet(f"{target}/version=2")
    assert latest_version(spark, target) == 1
    assert [r["v"] for r in read_latest(spark, target).collect()] == [1]
    path = write_version(spark.createDataFrame([(3,)], "v long"), target)
    assert path.endswith("version=3")
    assert [r["v"] for r in read_latest(spark, target).collect()] == [3]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_a_users_stays_never_overlap(spark, folder):
    from pyspark.sql import Window

    all_stays = queries.user_stays(spark, data_dir(folder))
    w = Window.partitionBy("user_id").orderBy("stay_start", "checkin_id")
    overlaps = all_stays.withColumn("next_start", F.lead("stay_start").over(w)).where(
        F.col("stay_end") > F.col("next_start"))
    assert overlaps.count() == 0
    assert all_stays.where(F.col("stay_end") <= F.col("stay_start")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recommendations_never_include_rated_venues(spark, folder):
    base = data_dir(folder)
    recs = queries.venue_recommendations(spark, base)
    rated = Tables(spark, base).ratings.select("user_id", "venue_id")
    assert recs.join(rated, ["user_id", "venue_id"], "left_semi").count() == 0
    assert recs.where((F.col("rank") < 1) | (F.col("rank") > 10) | (F.col("rating") < 3.5)).count() == 0


def test_incremental_run_that_died_before_publishing_is_completed(spark, scratch_dir):
    base = data_dir("sf0.001")
    t = Tables(spark, base)
    store = jobs.IncrementalAverages.under(scratch_dir)
    early, late = t.ratings.where("rated_at < '2025-01-01'"), t.ratings.where("rated_at >= '2025-01-01'")
    jobs.update_friend_averages(spark, t.friendships, early, store, delivery=1)
    # The second run commits its sums and stops before updating the serving table.
    assert jobs.fold_ratings(spark, t.friendships, late, store, delivery=2)
    resumed = jobs.update_friend_averages(spark, t.friendships, late, store, delivery=2)
    full = social.friend_averages(t.friendships, t.ratings)

    def rows(df):
        return sorted((r["user_id"], r["venue_id"], None if r["rating"] is None else round(r["rating"], 9))
                      for r in df.collect())

    assert rows(resumed) == rows(full)


def test_replay_round_trip_on_awkward_values(spark, scratch_dir):
    from datetime import datetime, timezone

    from venuepulse.sources.sinks import publish_checkins

    # Made-up check-ins with nulls, tiny and negative coordinates and a reset clock.
    rows = [
        (1, 7, 10, None, None, datetime(1970, 1, 1, tzinfo=timezone.utc)),
        (2, 7, 10, 1e-05, -122.123456789, datetime(2025, 12, 31, 23, 59, 59, tzinfo=timezone.utc)),
        (2, 7, 10, 1e-05, -122.123456789, datetime(2025, 12, 31, 23, 59, 59, tzinfo=timezone.utc)),
        (9223372036854775807, 0, -5, -33.8688, 151.2093, datetime(2025, 6, 1, 12, 0, tzinfo=timezone.utc)),
    ]
    original = spark.createDataFrame(rows, "checkin_id long, user_id long, venue_id long, latitude double, "
                                           "longitude double, created_at timestamp")
    publish_checkins(original, f"{scratch_dir}/out")
    lines = spark.read.text(f"{scratch_dir}/out")
    wrapped = lines.select(F.lit(0).alias("topic_partition"), F.monotonically_increasing_id().alias("message_offset"),
                           F.current_timestamp().alias("received_at"), F.encode("value", "UTF-8").alias("payload"))
    back = msg.parse_checkin_messages(wrapped).select(*original.columns)
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_send_time_field_is_optional_and_ignored_by_the_parser(spark, scratch_dir):
    from venuepulse.sources.sinks import checkin_payload

    checkins = Tables(spark, data_dir("sf0.001")).checkins.orderBy("checkin_id", "created_at").limit(5)
    plain = [r["payload"] for r in checkin_payload(checkins).collect()]
    stamped = [r["payload"] for r in checkin_payload(checkins, send_time=True).collect()]
    assert all(p.count("|") == 5 for p in plain)
    assert all(s.count("|") == 6 and s.startswith(p + "|") for s, p in zip(stamped, plain))
    wrapped = checkin_payload(checkins, send_time=True).select(
        F.lit(0).alias("topic_partition"), F.monotonically_increasing_id().alias("message_offset"),
        F.current_timestamp().alias("received_at"), F.encode("payload", "UTF-8").alias("payload"))
    back = msg.parse_checkin_messages(wrapped).select(*checkins.columns)
    assert back.exceptAll(checkins).count() == 0


def test_read_stored_prunes_columns(spark):
    from venuepulse.sources.tables import read_stored

    venues = read_stored(spark, f"{data_dir('sf0.001')}/venues.parquet", columns=["venue_id", "latitude"])
    assert venues.columns == ["venue_id", "latitude"]
    assert venues.count() == Tables(spark, data_dir("sf0.001")).venues.count()
