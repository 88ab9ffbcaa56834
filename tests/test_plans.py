"""Physical plans: no Python or Cartesian steps, pushed filters, pruned scans, early limits."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tests.conftest import data_dir
from venuepulse.operators import rankings
from venuepulse.plans import jobs, queries
from venuepulse.plans.tables import Tables

# Queries that only build a plan (no job runs while the DataFrame is built, except a count of the rows to rank).
PURE = [
    "friend_rating_rows", "friend_rating_rows_matching", "friend_ratings_located", "friend_activity",
    "user_category_counts", "venue_verdicts", "venue_recommendations", "friend_degree_stats",
    "reciprocal_friendships", "friendship_cleanup", "venue_rating_stats", "venues_in_box", "checkins_in_box",
    "checkin_dedup", "checkin_quality_report", "checkin_preview", "orphan_checkins", "venue_visit_counts",
    "crowd_tier_histogram", "daily_venue_visits", "venue_hourly_profile", "category_daily_visits",
    "daily_active_users", "user_checkin_summary", "venue_distinct_visitors", "venue_distinct_visitors_approx",
    "venue_checkin_centroids", "venue_scorecard", "top_venues_by_category", "friends_top_venues_by_category",
    "classify_visitors", "venue_local_share", "top_venues_by_visitor_group", "user_stays", "crowded_venues",
    "stay_length_quantiles_approx", "parse_checkin_messages", "drop_blank_messages", "message_rate_per_minute",
    "venue_visit_trends", "friend_rating_coverage", "recommendations_by_category",
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", PURE)
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, name):
    text = plan_text(getattr(queries, name)(spark, data_dir("sf0.001")))
    for step in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert step not in text, f"{name} plans {step}"


def test_box_bounds_reach_the_scan(spark):
    text = plan_text(queries.checkins_in_box(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(latitude,37.7)" in text
    assert "LessThanOrEqual(longitude,-122.35)" in text


def test_visit_counts_read_one_column(spark):
    text = plan_text(queries.venue_visit_counts(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<venue_id:bigint>" in text


def test_rankings_limit_each_group_before_the_shuffle(spark):
    text = plan_text(queries.top_venues_by_category(spark, data_dir("sf0.001")))
    assert "row_number(), 10, Partial" in text


def test_friend_averages_aggregate_before_joining(spark):
    text = plan_text(queries.friend_ratings_located(spark, data_dir("sf0.001")))
    assert "partial_sum(rating" in text and "partial_count(1)" in text


def _node_ids(text: str, kinds: tuple[str, ...], needle: str = "") -> list[int]:
    """Ids of formatted-plan nodes of the given kinds whose details mention ``needle``."""
    ids = []
    for block in text.split("\n\n"):
        head = block.strip().split("\n", 1)[0]
        if head.startswith("(") and any(kind in head for kind in kinds) and needle.lower() in block.lower():
            ids.append(int(head[1:head.index(")")]))
    return ids


def test_fragment_filter_runs_on_the_edges_before_the_join(spark):
    text = plan_text(queries.friend_rating_rows_matching(spark, data_dir("sf0.001")))
    filters = _node_ids(text, ("Filter",), "contains(cast(user_id")
    joins = _node_ids(text, ("HashJoin", "SortMergeJoin"))
    assert filters and joins
    # Formatted plans number nodes from the leaves up: a filter below the join has a smaller id.
    assert min(filters) < min(joins)
    # Every scan of the edges has the filter as its next step.
    scans = _node_ids(text, ("Scan parquet",), "friendships.parquet")
    assert [scan + 1 for scan in scans] == filters


def test_a_delivery_enters_the_friend_join_once(spark):
    t = Tables(spark, data_dir("sf0.001"))
    old = spark.createDataFrame([(1, 2, 3.0, 1, 1)], "user_id long, venue_id long, s double, n long, changed_in int")
    text = plan_text(jobs.merged_sums(old, t.friendships, t.ratings, 2))
    assert len(_node_ids(text, ("Scan parquet",), "ratings.parquet")) == 1


def test_stays_scan_once_without_a_join(spark):
    text = plan_text(queries.user_stays(spark, data_dir("sf0.001")))
    assert len(set(_node_ids(text, ("Scan parquet",)))) == 1
    assert not _node_ids(text, ("Join",))


def _shuffles(df) -> list[str]:
    """What rows are shuffled by."""
    return re.findall(r"hashpartitioning\([^)]*", plan_text(df))


def test_followed_accounts_are_not_shuffled_once_per_follower(spark):
    """One account with many followers that follows many: 250,000 meetings, but few rows on the way."""
    rows = [(0, u) for u in range(1, 501)] + [(f, 0) for f in range(1001, 1501)] + [(1400, 7), (1450, 1400)]
    edges = spark.createDataFrame(rows, "friend_id long, user_id long")
    found = rankings.friend_suggestions(edges, n=3)
    assert not [x for x in _shuffles(found) if "suggested_id" in x]
    best = {}
    for r in found.collect():
        best.setdefault(r.user_id, []).append((r.rank, r.suggested_id, r.common))
    assert best[1] == [(1, 1001, 1), (2, 1002, 1), (3, 1003, 1)]
    assert best[7] == [(1, 1450, 2), (2, 1001, 1), (3, 1002, 1)]
    assert best[8] == best[1]


def test_venues_like_the_visited_ones_are_not_shuffled_once_per_visitor(spark):
    checkins = spark.createDataFrame([(u, 1) for u in range(50)] + [(7, 2), (7, 2), (7, 3), (8, 4)], "user_id long, venue_id long")
    similar = spark.createDataFrame(
        [(1, 2, 0.5), (1, 6, 1 / 3), (2, 6, 1 / 3), (3, 6, 1 / 3), (1, 5, 0.25), (2, 5, 0.25), (3, 5, 0.5), (3, 1, 0.9)],
        "venue_id long, other_venue_id long, similarity double")
    found = rankings.visit_based_recommendations(checkins, similar, n=2)
    assert not [x for x in _shuffles(found) if "user_id" in x and "venue_id" in x]
    best = {}
    for r in found.collect():
        best.setdefault(r.user_id, []).append((r.rank, r.venue_id, round(r.score, 12)))
    assert len(best) == 50
    assert best[7] == [(1, 5, 1.0), (2, 6, 1.0)]  # equal but for the last digit of a third
    assert best[8] == best[0] == [(1, 2, 0.5), (2, 6, round(1 / 3, 12))]


def test_visits_of_friends_are_shuffled_once_after_they_are_spread(spark):
    checkins = spark.createDataFrame([(1, 5), (1, 5), (2, 5), (2, 6), (2, 9)], "user_id long, venue_id long")
    edges = spark.createDataFrame([(1, 3), (2, 3), (2, 3), (2, 4)], "friend_id long, user_id long")
    venues = spark.createDataFrame([(5, "Bar"), (6, " bar "), (6, "BAR"), (7, None)], "venue_id long, category string")
    found = rankings.friends_top_venues_by_category(checkins, edges, venues)
    assert not [x for x in _shuffles(found) if "user_id" in x and "category_key" in x]
    assert sorted(map(tuple, found.collect())) == [
        (3, "bar", 1, 5, 3), (3, "bar", 2, 6, 1), (3, "bar", 3, 6, 1), (4, "bar", 1, 5, 1), (4, "bar", 2, 6, 1), (4, "bar", 3, 6, 1)]
