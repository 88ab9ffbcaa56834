"""Streaming jobs: visit counts, ingestion, windowed counts, rankings and pushes.

Sinks are idempotent. ``foreachBatch`` jobs store each micro-batch under its
own ``batch_id`` partition with dynamic overwrite, so a batch replayed after
a restart replaces its earlier rows. Stateful aggregations run in ``update``
mode and append their changed rows as a log; readers take the newest row per
key (:func:`latest_per_key`). File sinks commit through Spark's own metadata
log and are exactly-once.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from venuepulse.operators import sketches
from venuepulse.operators.rankings import top_n
from venuepulse.operators.social import share_with_followers
from venuepulse.operators.traffic import total_visits
from venuepulse.operators.visitors import label_visitors
from venuepulse.sources.messages import PARSED_COLUMNS, parse_checkin_messages, tag_messages
from venuepulse.sources.sinks import read_batch_partitions, write_batch_partition
from venuepulse.streaming.compaction import FOLD_EVERY, latest_per_key, store_batch, stored_batches
from venuepulse.streaming.sources import start

log = logging.getLogger(__name__)


def static_dimension(df: DataFrame) -> DataFrame:
    """Read a static table once for the joins of every micro-batch.

    Once cached its size is known, so Spark broadcasts it under its own byte
    threshold and shuffles it otherwise.
    """
    cached = df.cache()
    cached.count()
    return cached


def stored_log(spark: SparkSession, target: str, columns: str) -> DataFrame:
    """The rows a job has stored, with their batch; none if the feed held no valid check-in."""
    schema = f"{columns}, batch_id long"
    stored = stored_batches(spark, target)
    return spark.createDataFrame([], schema) if stored is None else stored


# Visit counts per micro-batch -------------------------------------------------

def log_first_rows(spark: SparkSession, target: str, batch_id: int, n: int) -> None:
    """Log the first ``n`` rows that a micro-batch has stored, read back from its own files."""
    stored = read_batch_partitions(spark, f"{target}/batch_id={batch_id}")
    rows = [] if stored is None else stored.limit(n).collect()
    log.info("batch %d:%s", batch_id, "".join(f"\n  {row.asDict()}" for row in rows) or " no rows")


def venue_visits_stream_job(messages: DataFrame, venues: DataFrame, target: str, checkpoint: str,
                            every: str = "5 seconds", available_now: bool = False,
                            located: bool = True, show: int = 0, fold_every: int = FOLD_EVERY) -> StreamingQuery:
    """Count valid check-ins per venue in each micro-batch and store them by batch id.

    With ``located`` the counts carry the venue's coordinates and venues
    missing from the dimension are dropped; the dimension is read once at
    start. Without it every venue id is kept. Counting runs before the join,
    so the join sees one row per venue and batch. The first ``show`` rows of each
    batch are logged. After each ``fold_every`` batches the stored counts are summed
    per venue, so that reading them takes no longer however long the job has run.
    """
    spots = static_dimension(venues.select("venue_id", "latitude", "longitude")) if located else None

    def store(batch: DataFrame, batch_id: int) -> None:
        counts = parse_checkin_messages(batch).groupBy("venue_id").agg(F.count(F.lit(1)).alias("visits"))
        if spots is not None:
            counts = counts.join(spots, "venue_id")
        store_batch(counts, target, batch_id, total_visits if located else _visit_sums, fold_every)
        if show:
            log_first_rows(batch.sparkSession, target, batch_id, show)

    return start(messages.writeStream.foreachBatch(store), checkpoint, every, available_now)


def _visit_sums(stored: DataFrame) -> DataFrame:
    return stored.groupBy("venue_id").agg(F.sum("visits").cast("long").alias("visits"))


def fold_visits(stored: DataFrame) -> DataFrame:
    """One row per venue: its visits in all, with the newest batch's id and coordinates."""
    newest = F.max_by(F.struct("batch_id", "latitude", "longitude"), "batch_id").alias("newest")
    return stored.groupBy("venue_id").agg(F.sum("visits").cast("long").alias("visits"), newest).select(
        "newest.batch_id", "venue_id", "visits", "newest.latitude", "newest.longitude")


def stored_visit_totals(spark: SparkSession, target: str, located: bool = True) -> DataFrame:
    """Final totals per venue from the stored counts."""
    if located:
        return total_visits(stored_log(spark, target, "venue_id long, visits long, latitude double, longitude double"))
    return _visit_sums(stored_log(spark, target, "venue_id long, visits long"))


# Ingestion ------------------------------------------------------------------

def checkin_ingest_stream(messages: DataFrame, checkins_target: str, quarantine_target: str,
                          checkpoint: str, every: str = "5 seconds", available_now: bool = False) -> StreamingQuery:
    """Parse messages into a typed check-in table and a quarantine table.

    Each message lands in exactly one of them. Both tables are written per
    batch id, so a replayed batch overwrites its own rows; the micro-batch is
    cached so it is parsed once for both writes.
    """
    def store(batch: DataFrame, batch_id: int) -> None:
        tagged = tag_messages(batch).cache()
        try:
            write_batch_partition(tagged.where(F.col("reason").isNull()).select(*PARSED_COLUMNS),
                                  checkins_target, batch_id)
            write_batch_partition(tagged.where(F.col("reason").isNotNull()).select(
                "topic_partition", "message_offset", "raw", "reason"), quarantine_target, batch_id)
        finally:
            tagged.unpersist()

    return start(messages.writeStream.foreachBatch(store), checkpoint, every, available_now)


# Event-time windows, counted per micro-batch and summed when read ---------------

def _window_counts(messages: DataFrame, count: Callable[[DataFrame], DataFrame], target: str, checkpoint: str,
                   size: str, every: str, available_now: bool) -> StreamingQuery:
    """Store ``count(check-ins with window_start)`` of each micro-batch under its batch id.

    Counts add up, so no state or watermark is needed: a check-in counts in its own
    window however late it arrives, and one dated in the future touches no other window.
    """
    def store(batch: DataFrame, batch_id: int) -> None:
        dated = parse_checkin_messages(batch).where(F.col("created_at").isNotNull())
        write_batch_partition(count(dated.withColumn("window_start", F.window("created_at", size).start)), target, batch_id)

    return start(messages.writeStream.foreachBatch(store), checkpoint, every, available_now)


def windowed_venue_visits_stream(messages: DataFrame, target: str, checkpoint: str, size: str = "1 minute",
                                 every: str = "5 seconds", available_now: bool = False) -> StreamingQuery:
    """Visits per venue in tumbling event-time windows; read them with :func:`window_totals`."""
    def count(checkins: DataFrame) -> DataFrame:
        return checkins.groupBy("window_start", "venue_id").agg(F.count(F.lit(1)).alias("visits"))

    return _window_counts(messages, count, target, checkpoint, size, every, available_now)


def top_venues_by_group_stream(messages: DataFrame, members: DataFrame, venues: DataFrame, target: str,
                               checkpoint: str, size: str = "10 minutes", radius_km: float = 50.0,
                               every: str = "5 seconds", available_now: bool = False) -> StreamingQuery:
    """Visits per (window, visitor group, venue); rank them with :func:`top_venues_by_group`."""
    homes = static_dimension(members.select("user_id", "home_latitude", "home_longitude"))
    spots = static_dimension(venues.select("venue_id", "latitude", "longitude"))

    def count(checkins: DataFrame) -> DataFrame:
        labelled = label_visitors(checkins, homes, spots, radius_km)
        return labelled.groupBy("window_start", "visitor_group", "venue_id").agg(F.count(F.lit(1)).alias("visits"))

    return _window_counts(messages, count, target, checkpoint, size, every, available_now)


def friends_favourites_stream(messages: DataFrame, target: str, checkpoint: str, size: str = "10 minutes",
                              every: str = "5 seconds", available_now: bool = False) -> StreamingQuery:
    """Check-ins per (window, person, venue); :func:`friends_favourites` ranks them for the followers.

    Followers are joined only when ranking, so a widely followed person's check-in is stored once.
    """
    def count(checkins: DataFrame) -> DataFrame:
        return checkins.groupBy("window_start", F.col("user_id").alias("friend_id"), "venue_id").agg(
            F.count(F.lit(1)).alias("checkins"))

    return _window_counts(messages, count, target, checkpoint, size, every, available_now)


def window_totals(stored: DataFrame, keys: Sequence[str] = ("window_start", "venue_id"), measure: str = "visits") -> DataFrame:
    """Stored per-batch counts summed per key."""
    return stored.groupBy(*keys).agg(F.sum(measure).cast("long").alias(measure))


def top_venues_by_group(stored: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` venues per window and visitor group."""
    totals = window_totals(stored, ["window_start", "visitor_group", "venue_id"])
    return top_n(totals, ["window_start", "visitor_group"], [F.desc("visits"), F.asc("venue_id")], n).select(
        "window_start", "visitor_group", "rank", "venue_id", "visits")


def friends_favourites(stored: DataFrame, friendships: DataFrame, n: int = 10) -> DataFrame:
    """Per window and user, top ``n`` venues by distinct followed people checked in there, then their check-ins."""
    per_friend = window_totals(stored, ["window_start", "friend_id", "venue_id"], "checkins")
    edges = friendships.select("friend_id", "user_id").distinct()
    counts = share_with_followers(edges, per_friend).groupBy("window_start", "user_id", "venue_id").agg(
        F.count(F.lit(1)).alias("friends"), F.sum("checkins").cast("long").alias("checkins"))
    return top_n(counts, ["window_start", "user_id"], [F.desc("friends"), F.desc("checkins"), F.asc("venue_id")], n).select(
        "window_start", "user_id", "rank", "venue_id", "friends", "checkins")


# Stateful aggregations written as update logs ---------------------------------

def _update_log(aggregated: DataFrame, target: str, checkpoint: str, every: str | None,
                available_now: bool) -> StreamingQuery:
    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, target, batch_id)

    writer = aggregated.writeStream.outputMode("update").foreachBatch(store)
    return start(writer, checkpoint, every, available_now)


def running_venue_visits_stream(messages: DataFrame, venues: DataFrame, target: str, checkpoint: str,
                                every: str = "5 seconds", available_now: bool = False,
                                fold_every: int = FOLD_EVERY) -> StreamingQuery:
    """Running visit totals per known venue, emitted with coordinates as they change.

    Check-ins at unknown venues are dropped before the aggregation, so the
    state holds known venues only. After each ``fold_every`` batches only the newest total
    of each venue is kept for readers.
    """
    spots = static_dimension(venues.select("venue_id", "latitude", "longitude"))
    totals = (parse_checkin_messages(messages).join(spots.select("venue_id"), "venue_id", "left_semi")
              .groupBy("venue_id").agg(F.count(F.lit(1)).alias("visits")))

    def store(batch: DataFrame, batch_id: int) -> None:
        store_batch(batch.join(spots, "venue_id"), target, batch_id, lambda rows: latest_per_key(rows, ["venue_id"]), fold_every)

    writer = totals.writeStream.outputMode("update").foreachBatch(store)
    return start(writer, checkpoint, every, available_now)


def checkin_message_dedup_stream(messages: DataFrame, target: str, checkpoint: str, every: str = "5 seconds",
                                 available_now: bool = False) -> StreamingQuery:
    """Keep the first message of each check-in id by (received_at, partition, offset).

    The state holds the best message per id and survives restarts in the
    checkpoint; changed ids are appended to an update log.
    """
    order = ["received_at", "topic_partition", "message_offset"]
    rest = [c for c in PARSED_COLUMNS if c not in order]
    first = F.min(F.struct(*order, *rest)).alias("m")
    deduped = parse_checkin_messages(messages).groupBy(F.col("checkin_id").alias("id")).agg(first).select(
        *[F.col(f"m.{c}").alias(c) for c in PARSED_COLUMNS])
    return _update_log(deduped, target, checkpoint, every, available_now)


# Stateless pushes through exactly-once file sinks ------------------------------

def late_messages(checkins: DataFrame, min_delay_seconds: float = 60.0) -> DataFrame:
    """Check-ins received more than ``min_delay_seconds`` after they were created."""
    delay = (F.unix_micros("received_at") - F.unix_micros("created_at")) / F.lit(1_000_000.0)
    return checkins.where(F.col("created_at").isNotNull()).select(
        "topic_partition", "message_offset", "checkin_id", "created_at", "received_at",
        delay.alias("lateness_seconds")).where(F.col("lateness_seconds") > min_delay_seconds)


def live_recommendations(checkins: DataFrame, recommendations: DataFrame) -> DataFrame:
    """For each check-in, its user's stored recommendations except the venue just entered.

    Pass the stored recommendations through :func:`static_dimension` keyed by
    user_id, so micro-batches do not reshuffle the whole table.
    """
    recs = recommendations.select("user_id", F.col("venue_id").alias("rec_venue"), "rank")
    return (
        checkins.select("topic_partition", "message_offset", "checkin_id", "user_id",
                        F.col("venue_id").alias("at_venue"))
        .join(recs, "user_id")
        .where(F.col("rec_venue") != F.col("at_venue"))
        .select("topic_partition", "message_offset", "checkin_id", "user_id",
                F.col("rec_venue").alias("venue_id"), "rank")
    )


def to_files(stream: DataFrame, target: str, checkpoint: str, every: str = "5 seconds",
             available_now: bool = False) -> StreamingQuery:
    """Append a stateless stream to a Parquet folder through the exactly-once file sink."""
    writer = stream.writeStream.format("parquet").option("path", target).outputMode("append")
    return start(writer, checkpoint, every, available_now)


# Heavy hitters with a bounded summary -----------------------------------------

_SUMMARY_SCHEMA = "key bigint, count bigint, total bigint"


def heavy_hitter_stream(messages: DataFrame, target: str, checkpoint: str, k: int = 2000,
                        every: str = "5 seconds", available_now: bool = False) -> StreamingQuery:
    """Maintain a Misra-Gries summary of venue counts over the whole stream.

    Each micro-batch is counted per venue on the cluster and merged into the
    previous batch's summary of at most ``k`` venues. The summary, with the
    running total on a marker row, is stored under the batch id: a replayed
    batch reads the same previous summary and overwrites its own.
    """
    spark = messages.sparkSession

    def store(batch: DataFrame, batch_id: int) -> None:
        previous = None
        if batch_id > 0:
            try:
                previous = spark.read.schema(_SUMMARY_SCHEMA).parquet(f"{target}/batch_id={batch_id - 1}")
            except AnalysisException as exc:
                raise RuntimeError(f"summary of micro-batch {batch_id - 1} is missing") from exc
        counts = (parse_checkin_messages(batch).groupBy(F.col("venue_id").alias("key"))
                  .agg(F.count(F.lit(1)).alias("count"))).cache()
        total = counts.agg(F.sum("count")).collect()[0][0] or 0
        summary = None
        if previous is not None:
            total += previous.where(F.col("key").isNull()).agg(F.max("total")).collect()[0][0] or 0
            summary = previous.where(F.col("key").isNotNull()).select("key", "count")
        merged = sketches.merge_frequent_items(summary, counts, k)
        counts.unpersist()
        marker = spark.createDataFrame([(None, None, total)], _SUMMARY_SCHEMA)
        write_batch_partition(merged.withColumn("total", F.lit(None).cast("long")).unionByName(marker),
                              target, batch_id)

    return start(messages.writeStream.foreachBatch(store), checkpoint, every, available_now)


def read_heavy_hitters(spark: SparkSession, target: str, k: int = 2000, share: float = 0.01) -> DataFrame:
    """Venues holding at least ``share`` of all stream check-ins, with estimated counts."""
    stored = read_batch_partitions(spark, target)
    if stored is None:
        return spark.createDataFrame([], "venue_id bigint, visits_estimate bigint")
    last = stored.agg(F.max("batch_id")).collect()[0][0]
    summary = spark.read.schema(_SUMMARY_SCHEMA).parquet(f"{target}/batch_id={last}")
    total = summary.where(F.col("key").isNull()).agg(F.max("total")).collect()[0][0] or 0
    items = summary.where(F.col("key").isNotNull()).select("key", "count")
    return sketches.heavy_hitters(items, total, k, share).select(
        F.col("key").alias("venue_id"), F.col("count").cast("long").alias("visits_estimate"))
