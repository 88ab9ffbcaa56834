"""A hand-sized social graph and check-in log with known answers.

Edges include a repeated edge, one-way edges and a friend who rated
nothing; ratings include a repeat, an unknown venue and a null score.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from venuepulse.operators import rankings, social, stays, traffic

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)


@pytest.fixture()
def graph(spark):
    friendships = spark.createDataFrame([(2, 1), (3, 1), (3, 1), (1, 2), (2, 11), (9, 4)],
                                        "friend_id long, user_id long")
    ratings = spark.createDataFrame(
        [(2, 10, 5.0), (3, 10, 2.0), (2, 20, 4.0), (2, 20, 3.0), (3, 99, 4.0), (1, 10, 1.0), (1, 30, None)],
        "user_id long, venue_id long, rating double")
    venues = spark.createDataFrame([(10, 37.77, -122.42, "Bar"), (20, 37.80, -122.41, "bar "),
                                    (30, 40.71, -74.01, None)],
                                   "venue_id long, latitude double, longitude double, category string")
    return friendships, ratings, venues


def _rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()),
                  key=lambda row: tuple((v is None, v if v is not None else 0) for v in row))


def test_friend_rating_rows_per_user(graph):
    friendships, ratings, _ = graph
    rows = social.friend_rating_rows(friendships, ratings).groupBy("user_id").count()
    assert _rows(rows, "user_id", "count") == [(1, 7), (2, 2), (11, 3)]
    matching = social.users_matching(social.friend_rating_rows(friendships, ratings), "1").groupBy("user_id").count()
    assert _rows(matching, "user_id", "count") == [(1, 7), (11, 3)]


def test_friend_averages_weight_repeats(graph):
    friendships, ratings, venues = graph
    got = _rows(social.friend_averages(friendships, ratings), "user_id", "venue_id", "rating")
    assert got == [(1, 10, 3.0), (1, 20, 3.5), (1, 99, 4.0), (2, 10, 1.0), (2, 30, None),
                   (11, 10, 5.0), (11, 20, 3.5)]
    located = social.locate_ratings(social.friend_averages(friendships, ratings), venues)
    assert _rows(located, "user_id", "venue_id") == [(1, 10), (1, 20), (2, 10), (2, 30), (11, 10), (11, 20)]


def test_a_widely_followed_friend_is_split_over_tasks(spark):
    # Made-up graph: 2,000 users follow friend 1, one of them twice; few follow friend 2.
    edges = spark.range(2000).selectExpr("1L AS friend_id", "id AS user_id").union(
        spark.createDataFrame([(1, 7), (2, 7), (2, 8), (3, 9)], "friend_id long, user_id long"))
    rows = spark.createDataFrame([(1, 10), (1, 11), (2, 10), (4, 10)], "friend_id long, venue_id long")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        shared = social.share_with_followers(edges, rows, followers_per_chunk=100)
        tasks = {r[0] for r in shared.where("friend_id = 1").select(F.spark_partition_id()).distinct().collect()}
        assert len(tasks) > 4
        columns = ["friend_id", "user_id", "venue_id"]
        assert _rows(shared, *columns) == _rows(edges.join(rows, "friend_id"), *columns)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_verdicts_and_recommendations(graph):
    friendships, ratings, _ = graph
    averages = social.friend_averages(friendships, ratings)
    recommended = rankings.verdicts(averages).where("verdict = 'recommend'")
    assert _rows(recommended, "user_id", "venue_id") == [(1, 20), (1, 99), (11, 10), (11, 20)]
    unknown = rankings.verdicts(averages).where("verdict = 'unknown'")
    assert _rows(unknown, "user_id", "venue_id") == [(2, 30)]
    recs = rankings.recommend(averages, ratings, threshold=3.0)
    assert _rows(recs, "user_id", "venue_id", "rank") == [(1, 20, 2), (1, 99, 1), (11, 10, 1), (11, 20, 2)]


def test_activity_and_category_counts(graph):
    friendships, ratings, venues = graph
    activity = _rows(social.friend_activity(friendships, ratings), "user_id", "friend_id", "ratings", "mean_rating")
    assert activity == [(1, 2, 3, 4.0), (1, 3, 4, 3.0), (2, 1, 1, 1.0), (11, 2, 3, 4.0)]
    counts = _rows(social.user_category_counts(friendships, ratings, venues).where("category_key IS NOT NULL"),
                   "user_id", "category_key", "rows")
    assert counts == [(1, "bar", 5), (2, "bar", 1), (11, "bar", 3)]
    with_null = [r for r in social.user_category_counts(friendships, ratings, venues).collect()
                 if r["category_key"] is None]
    assert [(r["user_id"], r["rows"]) for r in with_null] == [(2, 1)]


def test_degree_stats_and_reciprocal_pairs(graph):
    friendships, _, _ = graph
    stats = {r["user_id"]: (r["followers"], r["following"], r["mutual"])
             for r in social.friend_degree_stats(friendships).collect()}
    assert stats[1] == (1, 2, 1)
    assert stats[2] == (2, 1, 1)
    assert stats[3] == (1, 0, 0)
    assert _rows(social.reciprocal_friendships(friendships), "user_a", "user_b") == [(1, 2)]


def test_circles_are_components(spark, graph):
    friendships, _, _ = graph
    got = _rows(social.friend_circles(friendships), "user_id", "circle_id", "circle_size")
    assert got == [(1, 1, 4), (2, 1, 4), (3, 1, 4), (4, 4, 2), (9, 4, 2), (11, 1, 4)]


@pytest.fixture()
def checkins(spark):
    # (id, user, venue, seconds after T0), fed as three groups of three.
    rows = [(1, 1, 10, 0), (2, 2, 10, 4), (3, 3, 99, 4), (4, 3, 10, 5), (5, 3, 10, 6), (6, 1, 20, 9),
            (7, 1, 10, 10), (8, 2, 10, 11), (9, 4, 10, 14)]
    data = [(i, u, v, None, None, T0 + timedelta(seconds=s)) for i, u, v, s in rows]
    return spark.createDataFrame(data, "checkin_id long, user_id long, venue_id long, latitude double, "
                                       "longitude double, created_at timestamp")


def _secs(ts):
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return int((ts - T0).total_seconds())


def test_stays_end_at_next_checkin_or_cap(checkins):
    got = sorted((r["venue_id"], _secs(r["stay_start"]), _secs(r["stay_end"]))
                 for r in stays.user_stays(checkins, "5 seconds").where("user_id = 1").collect())
    assert got == [(10, 0, 5), (10, 10, 15), (20, 9, 10)]


def test_stays_of_exact_replays_collapse(spark, checkins):
    doubled = checkins.unionByName(checkins.where("checkin_id = 1"))
    got = stays.user_stays(doubled, "5 seconds").where("checkin_id = 1").collect()
    assert len(got) == 1


def test_crowded_windows(checkins):
    windows = stays.crowded_venues(stays.user_stays(checkins, "5 seconds"), "5 seconds")
    got = sorted((_secs(r["window_start"]), r["users"], r["seconds"])
                 for r in windows.where("venue_id = 10").collect())
    assert got == [(0, 2, 6), (5, 2, 9), (10, 4, 11), (15, 2, 5)]


def test_visit_totals_sum_batches(spark):
    stored = spark.createDataFrame([(0, 10, 2, 1.0, 2.0), (0, 99, 1, None, None), (1, 10, 2, 1.0, 2.0),
                                    (1, 20, 1, 3.0, 4.0), (2, 10, 3, 1.5, 2.5)],
                                   "batch_id long, venue_id long, visits long, latitude double, longitude double")
    got = _rows(traffic.total_visits(stored), "venue_id", "visits", "latitude")
    assert got == [(10, 7, 1.5), (20, 1, 3.0), (99, 1, None)]


def test_ranking_ties_go_to_lower_venue(spark):
    counts = spark.createDataFrame([(5, 3), (4, 3), (9, 1)], "venue_id long, visits long")
    top = traffic.busiest_venues(counts, 2)
    assert _rows(top, "rank", "venue_id") == [(1, 4), (2, 5)]


def test_sliding_windows_match_brute_force(checkins):
    all_stays = stays.user_stays(checkins, "5 seconds").collect()
    got = {(_secs(r["window_start"]), r["venue_id"]): (r["users"], r["seconds"])
           for r in stays.crowded_venues(stays.user_stays(checkins, "5 seconds"), "6 seconds", 100,
                                         slide="2 seconds").collect()}
    expect: dict = {}
    for w in range(-10, 40, 2):
        for venue in {r["venue_id"] for r in all_stays}:
            users, seconds = set(), 0
            for r in all_stays:
                s, e = _secs(r["stay_start"]), _secs(r["stay_end"])
                if r["venue_id"] == venue and s < w + 6 and e > w:
                    users.add(r["user_id"])
                    seconds += min(e, w + 6) - max(s, w)
            if users:
                expect[(w, venue)] = (len(users), seconds)
    assert got == expect
