"""Similar venues, the rating predictor, the refresh of all serving tables and the live crowd, on small made-up rows."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from venuepulse import schemas
from venuepulse.operators import rating_model, social, visitors
from venuepulse.plans import jobs, queries
from venuepulse.plans.tables import Tables
from venuepulse.streaming import stays as live_stays
from venuepulse.streaming.sources import message_stream


def _most_similar(visits: set[tuple[int, int]], n: int) -> set[tuple]:
    users: dict[int, set[int]] = {}
    for user, venue in visits:
        users.setdefault(venue, set()).add(user)
    out = set()
    for venue, own in users.items():
        scored = sorted((-len(own & other) / len(own | other), v, len(own & other)) for v, other in users.items() if v != venue and own & other)
        out |= {(venue, rank, v, shared, -s) for rank, (s, v, shared) in enumerate(scored[:n], 1)}
    return out


def _errors(rows) -> tuple[float, float]:
    """Mean squared error of the predictions and of the mean training rating."""
    training = [r.rating for r in rows if (r.user_id + r.venue_id) % 10]
    mean = sum(training) / len(training)
    held = [r for r in rows if (r.user_id + r.venue_id) % 10 == 0]
    assert all(1 <= r.prediction <= 5 for r in held)
    return (math.sqrt(sum((r.rating - r.prediction) ** 2 for r in held) / len(held)),
            math.sqrt(sum((r.rating - mean) ** 2 for r in held) / len(held)))


@pytest.mark.parametrize("learnable", [True, False])
def test_rating_model_learns_what_there_is(spark, learnable):
    rng = random.Random(7)
    pairs = {(rng.randrange(900), rng.randrange(500)) for _ in range(5000)}
    rows = [(u, v, float(1 + u // 10 % 3 + v // 10 % 3 if learnable else rng.randint(1, 5))) for u, v in pairs]
    table = spark.createDataFrame(rows, "user_id long, venue_id long, rating double")
    model = rating_model.fit_rating_model(table.where("(user_id + venue_id) % 10 <> 0"))
    ours, mean = _errors(rating_model.predict_ratings(table, model).collect())
    assert ours <= (0.3 if learnable else 1.03) * mean
    unseen = rating_model.predict_ratings(spark.createDataFrame([(-1, -1)], "user_id long, venue_id long"), model)
    assert unseen.collect()[0].prediction == pytest.approx(model.mean)
    nothing = rating_model.fit_rating_model(table.limit(0))
    assert rating_model.predict_ratings(table, nothing).where("prediction IS NOT NULL").count() == 0


def test_refresh_stores_every_table_and_ignores_unfinished_runs(spark, scratch_dir):
    t = Tables(spark, data_dir("odd"))
    target = f"{scratch_dir}/serving"

    def run():
        return set(map(tuple, jobs.refresh_serving_tables(spark, t.checkins, t.friendships, t.ratings, t.venues, target).collect()))

    first = run()
    assert len(first) == 5
    # A run that died after its first table.
    spark.range(1).write.parquet(f"{target}/version=2/top_venues_by_category")
    for name in ("top_venues_by_category", "friends_top_venues_by_category", "venue_verdicts", "venue_recommendations"):
        stored = jobs.read_serving_table(spark, target, name)
        wanted = getattr(queries, name)(spark, data_dir("odd"))
        assert stored.count() == wanted.count() and stored.exceptAll(wanted).isEmpty()
    assert run() == first
    assert jobs.latest_version(spark, target) == 3


def _message(offset: int, user: int, venue: int, minute: float, late: float = 0, checkin: int | None = None) -> tuple:
    made = datetime(2026, 1, 5, 12, tzinfo=timezone.utc) + timedelta(minutes=minute)
    text = f"{offset if checkin is None else checkin}|{user}|{venue}|||{made:%Y-%m-%d %H:%M:%S}"
    return (0, offset, made + timedelta(minutes=late), 0, "checkins", None, text.encode())


def test_live_crowd_forgets_ended_stays_and_survives_restarts(spark, scratch_dir):
    feed, target, clock = (f"{scratch_dir}/{name}" for name in ("feed", "stays", "clock"))

    def deliver(*rows):
        spark.createDataFrame(rows, schemas.CHECKIN_MESSAGES).coalesce(1).write.mode("append").parquet(feed)
        live_stays.user_stays_stream(message_stream(spark, feed), target, f"{scratch_dir}/checkpoint",
                                     available_now=True, clock=clock).awaitTermination()

    def crowd(**options):
        return {r.venue_id: r.users for r in live_stays.live_crowd(spark, target, clock, **options).collect()}

    deliver(_message(1, 1, 10, 0), _message(2, 2, 10, 5), _message(3, 3, 11, 6), _message(4, 4, 12, 6), _message(5, 4, 13, 6, checkin=4))
    assert crowd() == {10: 2, 11: 1, 13: 1}  # of two check-ins alike but for the venue the higher venue keeps the stay
    deliver(_message(6, 1, 11, 100), _message(7, 5, 10, 600, late=-500))  # the second one's clock is ahead
    assert crowd() == {10: 1, 11: 2, 13: 1}
    deliver(_message(8, 3, 12, 50, late=60))  # late: user 3 had moved on
    assert crowd() == {10: 1, 11: 1, 12: 1, 13: 1}
    later = datetime(2026, 1, 5, 14, 30, tzinfo=timezone.utc)
    assert crowd(as_of=later) == {11: 1, 12: 1}  # nobody sent anything new


def test_estimated_homes_label_visitors_only_where_a_home_is_missing(spark):
    members = spark.createDataFrame([(1, 10.0, 10.0), (2, None, 10.0), (3, float("nan"), 0.0)],
                                    "user_id long, home_latitude double, home_longitude double")
    venues = spark.createDataFrame([(5, 50.0, 8.0)], "venue_id long, latitude double, longitude double")
    checkins = spark.sql("""
        SELECT id AS checkin_id, user_id, 5L AS venue_id, CAST(latitude AS double) AS latitude, 8.0D AS longitude, timestamp_seconds(seconds) AS created_at
        FROM VALUES (1L, 1L, 50, 1700000000), (2L, 2L, 50, 1700000000), (3L, 2L, 50, 1700100000), (4L, 2L, 20, 1700000000),
                    (5L, 2L, 20, 1700000001), (6L, 2L, 20, 1700000002), (7L, 3L, 50, 1000) AS t(id, user_id, latitude, seconds)""")
    estimates = visitors.member_home_estimates(members, checkins.union(checkins))
    assert [tuple(row) for row in estimates.collect()] == [(2, 50.0, 8.0, 2, 2)]  # two days count more than three visits
    filled = visitors.with_estimated_homes(members, estimates)
    groups = visitors.classify_visitors(checkins, filled, venues).select("user_id", "visitor_group").distinct().collect()
    assert {tuple(row) for row in groups} == {(1, "tourist"), (2, "local"), (3, "unknown")}


def test_suggestions_count_every_edge_of_widely_followed_accounts(spark, monkeypatch):
    """Against a brute-force count, with every account split over several tasks."""
    pairs = {(a * a + b) % 23 * 100 + (a + 3 * b) % 23 for a in range(23) for b in range(9)}
    follows = {(p // 100, p % 100) for p in pairs if p // 100 != p % 100}  # (friend, user)
    monkeypatch.setattr(social.share_with_followers, "__defaults__", (2,))
    found = {(r.user_id, r.suggested_id): r.common for r in social.friend_candidates(
        spark.createDataFrame(sorted(follows), "friend_id long, user_id long")).collect()}
    expect = {}
    for friend, user in follows:
        for other, follower in follows:
            if follower == friend and other != user and (other, user) not in follows:
                expect[user, other] = expect.get((user, other), 0) + 1
    assert found == expect and found
