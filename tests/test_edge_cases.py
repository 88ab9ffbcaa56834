"""Small made-up rows for the edge rules: ties, self loops, missing members, idempotent conforming."""

from __future__ import annotations

from datetime import datetime, timezone

from venuepulse.operators import quality, social, visitors

T = datetime(2025, 3, 1, tzinfo=timezone.utc)
LATER = datetime(2025, 3, 2, tzinfo=timezone.utc)


def test_latest_rating_tie_rules(spark):
    # Made-up events: a null and a score at the same time, two scores at the same time,
    # an exact repeat, and a later re-rating to null.
    rows = [
        (1, 10, None, T), (1, 10, 2.0, T),
        (2, 10, 3.0, T), (2, 10, 5.0, T),
        (3, 10, 4.0, T), (3, 10, 4.0, T),
        (4, 10, 5.0, T), (4, 10, None, LATER),
    ]
    ratings = spark.createDataFrame(rows, "user_id long, venue_id long, rating double, rated_at timestamp")
    got = {r["user_id"]: r["rating"] for r in quality.ratings_latest(ratings).collect()}
    assert got == {1: 2.0, 2: 5.0, 3: 4.0, 4: None}
    stats = quality.venue_rating_stats(ratings).collect()[0]
    assert (stats["raters"], stats["mean_rating"], stats["five_star"]) == (3, 11.0 / 3, 1)


def test_self_loops_and_repeats_in_graph_statistics(spark):
    edges = spark.createDataFrame([(1, 1), (1, 2), (1, 2), (2, 1), (3, 2), (4, 4)], "friend_id long, user_id long")
    stats = {r["user_id"]: (r["followers"], r["following"], r["mutual"])
             for r in social.friend_degree_stats(edges).collect()}
    assert stats == {1: (1, 1, 1), 2: (1, 2, 1), 3: (1, 0, 0)}
    assert [tuple(r) for r in social.reciprocal_friendships(edges).collect()] == [(1, 2)]
    members = spark.createDataFrame([(1,), (2,), (4,)], "user_id long")
    cleaned = sorted(tuple(r) for r in social.friendship_cleanup(edges, members).collect())
    assert cleaned == [(1, 2), (2, 1)]


def test_visitor_labels_for_missing_members_and_homes(spark):
    checkins = spark.createDataFrame(
        [(1, 1, 10, None, None, T), (2, 2, 10, None, None, T), (3, 3, 10, None, None, T),
         (4, 4, 10, None, None, T), (5, 1, 11, None, None, T), (6, 1, 99, None, None, T)],
        "checkin_id long, user_id long, venue_id long, latitude double, longitude double, created_at timestamp")
    venues = spark.createDataFrame([(10, 37.7749, -122.4194), (11, None, None)],
                                   "venue_id long, latitude double, longitude double")
    # Made-up homes: user 1 in the same city, user 2 far away, user 3 without a home, user 4 not a member.
    members = spark.createDataFrame([(1, 37.80, -122.27), (2, 40.71, -74.01), (3, None, -122.0)],
                                    "user_id long, home_latitude double, home_longitude double")
    got = {r["checkin_id"]: r["visitor_group"]
           for r in visitors.classify_visitors(checkins, members, venues).collect()}
    assert got == {1: "local", 2: "tourist", 3: "unknown", 4: "unknown", 5: "unknown"}


def test_radius_boundary_is_inclusive(spark):
    checkins = spark.createDataFrame([(1, 1, 10, None, None, T)],
                                     "checkin_id long, user_id long, venue_id long, latitude double, "
                                     "longitude double, created_at timestamp")
    venues = spark.createDataFrame([(10, 0.0, 0.0)], "venue_id long, latitude double, longitude double")
    # One degree of latitude on a 6371 km sphere is about 111.19 km.
    members = spark.createDataFrame([(1, 1.0, 0.0)], "user_id long, home_latitude double, home_longitude double")
    one_degree_km = 6371.0 * 3.141592653589793 / 180
    near = visitors.classify_visitors(checkins, members, venues, radius_km=one_degree_km + 1e-9).collect()
    far = visitors.classify_visitors(checkins, members, venues, radius_km=one_degree_km - 1e-6).collect()
    assert near[0]["visitor_group"] == "local" and far[0]["visitor_group"] == "tourist"


def test_conforming_venues_twice_changes_nothing(spark):
    venues = spark.createDataFrame(
        [(1, "  Café \\t", "Coffee Shop ", 1.0, 2.0), (2, None, None, None, None), (3, " \\t ", "  ", 3.0, 4.0)],
        "venue_id long, venue_name string, category string, latitude double, longitude double")
    venues = venues.selectExpr("venue_id", "replace(venue_name, '\\\\t', '\\t') AS venue_name", "category",
                               "latitude", "longitude")
    once = quality.venue_dimension_conform(venues)
    twice = quality.venue_dimension_conform(once)
    assert sorted(map(tuple, once.collect()), key=lambda r: r[0]) == [
        (1, "Café", "coffee shop", 1.0, 2.0), (2, None, None, None, None), (3, None, None, 3.0, 4.0)]
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_late_and_future_checkins_correct_live_stays(spark, scratch_dir):
    from datetime import timedelta

    from venuepulse.operators.stays import user_stays
    from venuepulse.sources.messages import parse_checkin_messages
    from venuepulse.streaming import stays as live
    from venuepulse.streaming.sources import message_stream

    base = datetime(2026, 1, 5, tzinfo=timezone.utc)

    def at(minutes):
        return (base + timedelta(minutes=minutes)).strftime("%Y-%m-%d %H:%M:%S")

    # Made-up deliveries of (checkin_id, user, venue, minute): batch two holds one dated next year and
    # batch three some ten hours late: between two stored ones, at the time of a stored one, and across midnight.
    deliveries = [
        [(1, 1, 10, 600), (2, 1, 11, 630), (3, 2, 10, 605), (8, 3, 10, 1430)],
        [(4, 1, 12, 1230), (5, 2, 11, 525_600)],
        [(6, 1, 13, 610), (7, 2, 12, 605), (9, 3, 11, 1445), (10, 1, 14, 0)],
    ]
    offset = 0
    for i, batch in enumerate(deliveries):
        rows = []
        for cid, user, venue, minute in batch:
            rows.append((0, offset, base, 0, "checkins", None, f"{cid}|{user}|{venue}|||{at(minute)}\n".encode()))
            offset += 1
        spark.createDataFrame(rows, "topic_partition int, message_offset long, received_at timestamp, "
                                    "timestamp_type int, topic string, message_key binary, payload binary"
                              ).coalesce(1).write.parquet(f"{scratch_dir}/inbox/part-{i}")
    target, checkpoint = f"{scratch_dir}/stays", f"{scratch_dir}/checkpoint"
    stream = message_stream(spark, f"{scratch_dir}/inbox/*", max_files_per_trigger=1)
    query = live.user_stays_stream(stream, target, checkpoint, available_now=True)
    query.awaitTermination()
    columns = ["checkin_id", "user_id", "venue_id", "stay_start", "stay_end"]
    expect = user_stays(parse_checkin_messages(spark.read.parquet(f"{scratch_dir}/inbox/*"))).select(columns)
    got = sorted(map(tuple, live.current_stays(spark, target).select(columns).collect()))
    assert got == sorted(map(tuple, expect.collect())) and len(got) == 9


def test_windowed_counts_keep_late_and_future_rows(spark, scratch_dir):
    from datetime import timedelta

    from venuepulse.sources.sinks import read_batch_partitions
    from venuepulse.streaming import jobs as live
    from venuepulse.streaming.sources import message_stream

    base = datetime(2026, 1, 5, tzinfo=timezone.utc)

    def at(minutes):
        return (base + timedelta(minutes=minutes)).strftime("%Y-%m-%d %H:%M:%S")

    # Made-up deliveries of (checkin_id, venue, minute): the second batch holds one dated
    # next year; the third brings one of a new window and one ten hours late.
    deliveries = [[(1, 10, 600), (2, 10, 600)], [(3, 10, 525_600)], [(4, 10, 630), (5, 10, 0), (6, 10, 600)]]
    offset = 0
    for i, batch in enumerate(deliveries):
        rows = []
        for cid, venue, minute in batch:
            rows.append((0, offset, base, 0, "checkins", None, f"{cid}|1|{venue}|||{at(minute)}".encode()))
            offset += 1
        spark.createDataFrame(rows, "topic_partition int, message_offset long, received_at timestamp, "
                                    "timestamp_type int, topic string, message_key binary, payload binary"
                              ).coalesce(1).write.parquet(f"{scratch_dir}/inbox/part-{i}")
    target = f"{scratch_dir}/windows"
    stream = message_stream(spark, f"{scratch_dir}/inbox/*", max_files_per_trigger=1)
    query = live.windowed_venue_visits_stream(stream, target, f"{scratch_dir}/checkpoint", available_now=True)
    query.awaitTermination()
    final = {(r["window_start"].replace(tzinfo=timezone.utc) - base).total_seconds() // 60: r["visits"]
             for r in live.window_totals(read_batch_partitions(spark, target)).collect()}
    assert final == {0: 1, 600: 3, 630: 1, 525_600: 1}
