"""Batch jobs that store tables: friend ratings, located ratings, current ratings.

Each job runs from input paths to stored, versioned tables and can be rerun
on the same input without changing what readers see.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuepulse import schemas
from venuepulse.operators import quality, rankings, social
from venuepulse.sources.keyed import read_keyed, upsert
from venuepulse.sources.lines import (
    parse_friend_average_lines,
    parse_friendship_lines,
    parse_rating_lines,
    parse_venue_lines,
)
from venuepulse.sources.scratch import stored
from venuepulse.sources.sinks import export_csv, latest_version, read_latest, write_together, write_version
from venuepulse.sources.tables import read_lines


@dataclass
class FriendRatingOutputs:
    """Where the friend-rating job stores its tables."""

    detail: str
    averages: str
    export: str

    @classmethod
    def under(cls, root: str) -> "FriendRatingOutputs":
        """The three tables in folders below ``root``."""
        return cls(f"{root}/friend_rating_rows", f"{root}/friend_averages", f"{root}/friend_averages_csv")


def _read_input(spark: SparkSession, path: str, schema, parse: Callable[[DataFrame, str], DataFrame],
                sep: str | None) -> DataFrame:
    """A Parquet table, or with ``sep`` a text export with that separator."""
    return spark.read.schema(schema).parquet(path) if sep is None else parse(read_lines(spark, path), sep)


def friend_ratings_batch_job(spark: SparkSession, friendships_path: str, ratings_path: str, out: FriendRatingOutputs,
                             fragment: str | None = None, sep: str | None = None) -> DataFrame:
    """Job one: store every friend rating row and each user's friend averages.

    Inputs are Parquet tables, or with ``sep`` text exports with that separator.

    Replaces the detail table, upserts averages into the serving table keyed
    by (user_id, venue_id) and exports them as headerless comma text. The
    averages come from pre-aggregated sums, not from the stored detail rows.
    """
    friendships = _read_input(spark, friendships_path, schemas.FRIENDSHIPS, parse_friendship_lines, sep)
    ratings = _read_input(spark, ratings_path, schemas.RATINGS, parse_rating_lines, sep)
    edges = friendships if fragment is None else social.users_matching(friendships, fragment)
    write_version(social.friend_rating_rows(edges, ratings), out.detail)
    averages = social.friend_averages(friendships, ratings, fragment)
    upsert(averages, out.averages, ["user_id", "venue_id"])
    served = read_keyed(spark, out.averages, averages.schema)
    export_csv(served.select("user_id", "venue_id", "rating"), out.export)
    return served


def read_friend_average_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Parse the newest comma export of friend averages."""
    version = latest_version(spark, export_dir, "text")
    if version is None:
        return spark.createDataFrame([], schemas.FRIEND_AVERAGES)
    return parse_friend_average_lines(read_lines(spark, f"{export_dir}/version={version}"))


def located_friend_ratings_job(spark: SparkSession, export_dir: str, venues_path: str, target: str,
                               sep: str | None = None) -> DataFrame:
    """Job two: friend averages from the comma export, with venue coordinates.

    Upserted into a serving table keyed by user_id, then venue_id, and sorted
    by user so a lookup of one user reads few files. Venues are a Parquet table,
    or with ``sep`` a text export with that separator.
    """
    venues = _read_input(spark, venues_path, schemas.VENUES, parse_venue_lines, sep)
    located = social.locate_ratings(read_friend_average_export(spark, export_dir), venues)
    upsert(located, target, ["user_id", "venue_id"])
    return read_keyed(spark, target, located.schema)


def friend_map_job(spark: SparkSession, friendships_path: str, ratings_path: str, venues_path: str, root: str,
                   sep: str | None = None) -> DataFrame:
    """Both friend-rating jobs in one run: from three inputs to the located averages behind the per-user map.

    All tables are stored below ``root``; running again on the same inputs leaves their rows as they are.
    """
    out = FriendRatingOutputs.under(root)
    friend_ratings_batch_job(spark, friendships_path, ratings_path, out, sep=sep)
    return located_friend_ratings_job(spark, out.export, venues_path, f"{root}/friend_rating_locations", sep)


def user_friend_rating_map(located: DataFrame, user_id: int) -> DataFrame:
    """One user's located friend averages with a 0..1 scale among that user's rows."""
    rows = social.for_user(located, user_id)
    bounds = rows.groupBy("user_id").agg(F.min("rating").alias("lo"), F.max("rating").alias("hi"))
    scaled = F.when(F.col("hi") != F.col("lo"), (F.col("rating") - F.col("lo")) / (F.col("hi") - F.col("lo")))
    return rows.join(bounds, "user_id").select(
        "venue_id", "rating", "latitude", "longitude", scaled.cast("double").alias("scaled"))


# All serving tables at once --------------------------------------------------------

def refresh_serving_tables(spark: SparkSession, checkins: DataFrame, friendships: DataFrame, ratings: DataFrame,
                           venues: DataFrame, target: str) -> DataFrame:
    """Rebuild the tables behind rankings, friend ratings and recommendations, and switch readers to all of them at once.

    The friend averages are computed once for the three tables that need them. Returns table_name, rows
    and venues (distinct) per table. Read a table with :func:`read_serving_table`.
    """
    averages = stored(social.friend_averages(friendships, ratings), "friend-averages")
    tables = {
        "top_venues_by_category": rankings.top_venues_by_category(checkins, venues),
        "friends_top_venues_by_category": rankings.friends_top_venues_by_category(checkins, friendships, venues),
        "located_friend_ratings_job": social.locate_ratings(averages, venues).select(
            "user_id", "venue_id", "rating", "latitude", "longitude"),
        "venue_verdicts": rankings.verdicts(averages),
        "venue_recommendations": rankings.recommend(averages, ratings),
    }
    version = write_together(tables, target)
    sizes = [spark.read.schema(table.schema).parquet(f"{version}/{name}").agg(
        F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"), F.count_distinct("venue_id").alias("venues"))
        for name, table in tables.items()]
    return reduce(DataFrame.unionByName, sizes)


def read_serving_table(spark: SparkSession, target: str, name: str) -> DataFrame:
    """A serving table as the last complete refresh left it."""
    return spark.read.parquet(f"{target}/version={latest_version(spark, target)}/{name}")


# Incremental friend averages ----------------------------------------------------

_SUMS_SCHEMA = "user_id bigint, venue_id bigint, s double, n bigint, changed_in int"


@dataclass
class IncrementalAverages:
    """Stored state of incremental friend averages.

    ``sums`` holds per-(user, venue) running sums and counts with the delivery
    that last changed each row, plus one marker row (null ``n``) with the newest
    delivery folded in, so both are committed together. ``published`` records
    the last delivery reflected in the ``serving`` table.
    """

    sums: str
    published: str
    serving: str

    @classmethod
    def under(cls, root: str) -> "IncrementalAverages":
        """The state tables in folders below ``root``."""
        return cls(f"{root}/friend_rating_sums", f"{root}/published_delivery", f"{root}/friend_averages")


def _folded_sums(spark: SparkSession, store: IncrementalAverages) -> tuple[DataFrame | None, int]:
    """The stored sums and the newest delivery in them (0 before the first)."""
    stored = read_latest(spark, store.sums, schema=_SUMS_SCHEMA)
    if stored is None:
        return None, 0
    return stored.where("n IS NOT NULL"), stored.where("n IS NULL").collect()[0]["changed_in"]


def publish_changed_averages(spark: SparkSession, store: IncrementalAverages) -> None:
    """Bring the serving table up to the latest committed sums.

    Upserts the averages of every pair changed after the last published
    delivery; does nothing when the serving table is current, so it is safe to repeat.
    """
    sums, newest = _folded_sums(spark, store)
    published = read_latest(spark, store.published)
    done = published.collect()[0]["delivery"] if published is not None else 0
    if sums is None or done >= newest:
        return
    changed = social.mean_ratings(sums.where(F.col("changed_in") > done))
    upsert(changed, store.serving, ["user_id", "venue_id"])
    write_version(spark.createDataFrame([(newest,)], "delivery int"), store.published)


def merged_sums(old: DataFrame | None, friendships: DataFrame, delivered: DataFrame, delivery: int) -> DataFrame:
    """Running sums with the delivered ratings added: one friend join and one aggregation."""
    added = social.friend_sums(friendships, delivered).withColumn("changed_in", F.lit(delivery))
    if old is None:
        return added
    return old.unionByName(added).groupBy("user_id", "venue_id").agg(
        F.sum("s").alias("s"), F.sum("n").alias("n"), F.max("changed_in").alias("changed_in"))


def fold_ratings(spark: SparkSession, friendships: DataFrame, delivered: DataFrame, store: IncrementalAverages,
                 delivery: int) -> bool:
    """Add the friend sums of one delivery; returns False when it was folded in before."""
    old, newest = _folded_sums(spark, store)
    if delivery <= newest:
        return False
    marker = spark.createDataFrame([(None, None, None, None, delivery)], _SUMS_SCHEMA)
    write_version(merged_sums(old, friendships, delivered, delivery).unionByName(marker), store.sums)
    return True


def update_friend_averages(spark: SparkSession, friendships: DataFrame, delivered: DataFrame,
                           store: IncrementalAverages, delivery: int) -> DataFrame:
    """Fold newly delivered ratings into the served averages, whenever they were given.

    ``delivery`` numbers the deliveries from 1 upwards, in the order they are
    folded in; one that was folded in before changes nothing. History is never
    joined again. Each step commits atomically and the serving table is first
    brought up to the committed sums, so a run that died half-way is completed
    by the next one. Friendships are taken as fixed between runs.
    """
    publish_changed_averages(spark, store)
    if fold_ratings(spark, friendships, delivered, store, delivery):
        publish_changed_averages(spark, store)
    return read_keyed(spark, store.serving, schemas.FRIEND_AVERAGES)


# Current ratings, quarantines and conformed dimensions ----------------------------

def merge_current_ratings(spark: SparkSession, events: DataFrame, target: str) -> DataFrame:
    """Upsert rating events into the current-ratings table; the latest event wins.

    The merge is a max over (rated_at, has rating, rating), so applying the
    same events again changes nothing.
    """
    current = read_latest(spark, target)
    combined = events.select("user_id", "venue_id", "rating", "rated_at")
    if current is not None:
        combined = current.unionByName(combined)
    write_version(quality.ratings_latest(combined), target, sort_keys=["user_id", "venue_id"])
    return read_latest(spark, target)


def split_ratings(spark: SparkSession, tagged: DataFrame, usable_target: str, quarantine_target: str) -> DataFrame:
    """Write usable and quarantined rating rows to separate tables; return both."""
    tagged = tagged.cache()
    write_version(tagged.where(F.col("reason").isNull()), usable_target)
    write_version(tagged.where(F.col("reason").isNotNull()), quarantine_target)
    tagged.unpersist()
    return read_latest(spark, usable_target).unionByName(read_latest(spark, quarantine_target))
