"""All live features side by side on one check-in feed.

Each feature is a streaming query of its own with its own checkpoint, so one that fails or falls
behind does not hold up the others, and a restart goes on where each of them stopped. The price is
that every query reads and parses the feed; the features about who is where share one query. What the
features have stored can be read at any time, also while they run.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from venuepulse.operators.rankings import venue_recommendations
from venuepulse.operators.stays import crowded_venues, friends_here
from venuepulse.plans.tables import Tables
from venuepulse.sources.messages import parse_checkin_messages
from venuepulse.sources.sinks import read_latest, write_version
from venuepulse.streaming import jobs, stays

FEATURES = ("running_venue_visits_stream", "top_venues_by_group_stream", "friends_favourites_stream",
            "crowded_venues_stream", "live_recommendations_stream", "live_crowd_now")
ON_REQUEST = ("friends_here_stream",)  # started only when named
FROM_STAYS = {"crowded_venues_stream", "live_crowd_now", "friends_here_stream"}


class LiveService:
    """The live features over one feed and one folder of tables, stored below ``root``."""

    def __init__(self, spark: SparkSession, base_dir: str, root: str) -> None:
        self.spark, self.tables, self.root = spark, Tables(spark, base_dir), root

    def _stays(self) -> tuple[str, str]:
        return f"{self.root}/stays", f"{self.root}/stays_clock"

    def _recommendations(self) -> DataFrame:
        """The recommendations to push: computed at the first start, then the stored ones."""
        path = f"{self.root}/recommendations"
        if read_latest(self.spark, path) is None:
            write_version(venue_recommendations(self.tables.friendships, self.tables.ratings), path, sort_keys=["user_id"])
        return read_latest(self.spark, path)

    def start(self, messages: DataFrame, features: Sequence[str] = FEATURES, every: str = "5 seconds",
              available_now: bool = False) -> list[StreamingQuery]:
        """Start or resume the queries behind ``features``."""
        t, when, queries = self.tables, {"every": every, "available_now": available_now}, []

        def places(name: str) -> tuple[str, str]:
            return f"{self.root}/{name}", f"{self.root}/checkpoints/{name}"

        for name in features:
            if name == "running_venue_visits_stream":
                queries.append(jobs.running_venue_visits_stream(messages, t.venues, *places(name), **when))
            elif name == "top_venues_by_group_stream":
                queries.append(jobs.top_venues_by_group_stream(messages, t.members, t.venues, *places(name), **when))
            elif name == "friends_favourites_stream":
                queries.append(jobs.friends_favourites_stream(messages, *places(name), **when))
            elif name == "live_recommendations_stream":
                pushes = jobs.live_recommendations(parse_checkin_messages(messages), jobs.static_dimension(self._recommendations()))
                queries.append(jobs.to_files(pushes, *places(name), **when))
            elif name not in FROM_STAYS:
                raise ValueError(f"unknown feature {name}")
        if FROM_STAYS & set(features):
            target, clock = self._stays()
            queries.append(stays.user_stays_stream(messages, target, f"{self.root}/checkpoints/stays", clock=clock, **when))
        return queries

    def read(self, name: str) -> DataFrame:
        """The current state of a feature's live table; it must have been started before."""
        path = f"{self.root}/{name}"
        if name == "running_venue_visits_stream":
            log = jobs.stored_log(self.spark, path, "venue_id long, visits long, latitude double, longitude double")
            return jobs.latest_per_key(log, ["venue_id"]).select("venue_id", "visits", "latitude", "longitude")
        if name == "top_venues_by_group_stream":
            return jobs.top_venues_by_group(jobs.stored_log(
                self.spark, path, "window_start timestamp, visitor_group string, venue_id long, visits long"))
        if name == "friends_favourites_stream":
            return jobs.friends_favourites(jobs.stored_log(
                self.spark, path, "window_start timestamp, friend_id long, venue_id long, checkins long"), self.tables.friendships)
        if name == "live_recommendations_stream":
            shape = jobs.live_recommendations(parse_checkin_messages(self.tables.messages), self._recommendations()).schema
            return self.spark.read.schema(shape).parquet(path)
        target, clock = self._stays()
        if name == "crowded_venues_stream":
            return crowded_venues(stays.current_stays(self.spark, target), "15 minutes")
        if name == "friends_here_stream":
            return friends_here(stays.current_stays(self.spark, target), self.tables.friendships)
        return stays.live_crowd(self.spark, target, clock)

    def summary(self) -> DataFrame:
        """Per live table its name, rows and distinct venues."""
        return reduce(DataFrame.unionByName, [self.read(name).agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"), F.count_distinct("venue_id").alias("venues"))
            for name in FEATURES])
