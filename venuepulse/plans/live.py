"""Streaming queries run over the message table until it is fully processed.

Each function streams ``checkin_messages`` (as a file source) through its
job with a fresh checkpoint, waits until everything available has been
processed and returns the job's final state as a batch DataFrame. In
production the same jobs run with processing-time triggers over a topic.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuepulse.operators import rankings, stays
from venuepulse.operators.traffic import against_usual, map_tiles, traffic_intensity_map, traffic_map
from venuepulse.plans.tables import Tables
from venuepulse.session import new_work_dir
from venuepulse.sources import messages as msg
from venuepulse.sources.sinks import read_batch_partitions, read_latest, write_version
from venuepulse.streaming import jobs as live
from venuepulse.streaming import service
from venuepulse.streaming import stays as live_stays
from venuepulse.streaming.replay import replay_history
from venuepulse.streaming.sources import message_stream


class _Run:
    """A fresh working folder with a checkpoint for one streaming run."""

    def __init__(self, spark: SparkSession, name: str):
        self.root = new_work_dir(spark, name)
        self.checkpoint = f"{self.root}/checkpoint"

    def out(self, name: str) -> str:
        """A table folder of this run."""
        return f"{self.root}/{name}"


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return message_stream(spark, Tables(spark, base_dir).path("checkin_messages"))


# All features at once ----------------------------------------------------------------

def live_service_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run every live feature on the whole feed; per live table its name, rows and distinct venues."""
    live_service = service.LiveService(spark, base_dir, new_work_dir(spark, "live-service"))
    for query in live_service.start(_stream(spark, base_dir), available_now=True):
        _finish(query)
    return live_service.summary()


# Per-batch visit counts and the dashboard queries over them --------------------------

def _stored_visits(spark: SparkSession, base_dir: str, located: bool = True) -> DataFrame:
    run = _Run(spark, "venue-visits")
    target = run.out("venue_visits")
    _finish(live.venue_visits_stream_job(_stream(spark, base_dir), Tables(spark, base_dir).venues, target,
                                         run.checkpoint, available_now=True, located=located))
    return live.stored_visit_totals(spark, target, located)


def venue_visits_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the messages through the per-batch visit-count job; final totals with coordinates."""
    return _stored_visits(spark, base_dir)


def venue_visits_unlocated_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-batch visit-count job without coordinates; unknown venues kept."""
    return _stored_visits(spark, base_dir, located=False)


def venue_visit_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored per-batch counts summed per venue with the newest batch's coordinates."""
    return _stored_visits(spark, base_dir)


def traffic_map_query(spark: SparkSession, base_dir: str, n: int = 500) -> DataFrame:
    """The ``n`` busiest venues from the stored counts, with rank and crowd tier."""
    return traffic_map(_stored_visits(spark, base_dir), n)


def traffic_intensity_map_query(spark: SparkSession, base_dir: str, n: int = 500) -> DataFrame:
    """The ``n`` busiest venues with visits scaled to 0..1 among them."""
    return traffic_intensity_map(_stored_visits(spark, base_dir), n)


def traffic_map_tiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """All venues' live visits as map cells per zoom level, stored in order of zoom for the dashboard."""
    target = f"{new_work_dir(spark, 'map-tiles')}/map_tiles"
    write_version(map_tiles(_stored_visits(spark, base_dir)), target, sort_keys=["zoom", "x", "y"])
    return read_latest(spark, target)


def live_traffic_replay_job(spark: SparkSession, base_dir: str, pieces: int = 4) -> DataFrame:
    """Fill the traffic map from history: the live count runs while all past check-ins are sent to its feed."""
    t, run = Tables(spark, base_dir), _Run(spark, "traffic-replay")
    feed, target = run.out("feed"), run.out("venue_visits")
    counting = live.venue_visits_stream_job(message_stream(spark, feed, create=True), t.venues, target, run.checkpoint, show=5)
    try:
        replay_history(t.checkins, feed, run.out("replay"), pieces)
        counting.processAllAvailable()
    finally:
        counting.stop()
    return live.stored_visit_totals(spark, target)


# Ingestion and deduplication ---------------------------------------------------------

def checkin_ingest_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the messages into the typed check-in table; return its final content."""
    run = _Run(spark, "checkin-ingest")
    checkins, quarantine = run.out("checkins"), run.out("quarantine")
    _finish(live.checkin_ingest_stream(_stream(spark, base_dir), checkins, quarantine, run.checkpoint,
                                       available_now=True))
    stored = read_batch_partitions(spark, checkins)
    if stored is None:
        return msg.parse_checkin_messages(Tables(spark, base_dir).messages).limit(0)
    return stored.select(*msg.PARSED_COLUMNS)


def checkin_message_dedup_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep the first message of each check-in id across the stream."""
    run = _Run(spark, "message-dedup")
    target = run.out("first_messages")
    _finish(live.checkin_message_dedup_stream(_stream(spark, base_dir), target, run.checkpoint,
                                              available_now=True))
    parsed = msg.parse_checkin_messages(Tables(spark, base_dir).messages).select(*msg.PARSED_COLUMNS)
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in parsed.schema)
    return live.latest_per_key(live.stored_log(spark, target, columns), ["checkin_id"]).select(*msg.PARSED_COLUMNS)


# Windowed and running counts -----------------------------------------------------------

def windowed_venue_visits_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final visits per venue and one-minute event-time window."""
    run = _Run(spark, "windowed-visits")
    target = run.out("window_visits")
    _finish(live.windowed_venue_visits_stream(_stream(spark, base_dir), target, run.checkpoint,
                                              available_now=True))
    return live.window_totals(live.stored_log(spark, target, "window_start timestamp, venue_id long, visits long"))


def busier_than_usual_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each venue's live check-ins per hour next to what is usual there at that hour of day."""
    run = _Run(spark, "busier-than-usual")
    target = run.out("hourly_visits")
    _finish(live.windowed_venue_visits_stream(_stream(spark, base_dir), target, run.checkpoint, "1 hour", available_now=True))
    hourly = live.window_totals(live.stored_log(spark, target, "window_start timestamp, venue_id long, visits long"))
    return against_usual(hourly.withColumnRenamed("window_start", "hour_start"), Tables(spark, base_dir).checkins)


def running_venue_visits_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final running visit totals per known venue with coordinates."""
    run = _Run(spark, "running-visits")
    target = run.out("running_visits")
    _finish(live.running_venue_visits_stream(_stream(spark, base_dir), Tables(spark, base_dir).venues, target,
                                             run.checkpoint, available_now=True))
    return live.latest_per_key(
        live.stored_log(spark, target, "venue_id long, visits long, latitude double, longitude double"), ["venue_id"]).select(
        "venue_id", "visits", "latitude", "longitude")


def top_venues_by_group_stream(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Top ``n`` venues per ten-minute window and visitor group."""
    t = Tables(spark, base_dir)
    run = _Run(spark, "group-top-venues")
    target = run.out("group_window_visits")
    _finish(live.top_venues_by_group_stream(_stream(spark, base_dir), t.members, t.venues, target,
                                            run.checkpoint, available_now=True))
    log = live.stored_log(spark, target, "window_start timestamp, visitor_group string, venue_id long, visits long")
    return live.top_venues_by_group(log, n)


def friends_favourites_stream(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Per ten-minute window and user, top ``n`` venues by followed people checked in."""
    t = Tables(spark, base_dir)
    run = _Run(spark, "friends-favourites")
    target = run.out("friend_window_visits")
    _finish(live.friends_favourites_stream(_stream(spark, base_dir), target, run.checkpoint, available_now=True))
    log = live.stored_log(spark, target, "window_start timestamp, friend_id long, venue_id long, checkins long")
    return live.friends_favourites(log, t.friendships, n)


# Stays and crowding ------------------------------------------------------------------------

def _stream_stays(spark: SparkSession, base_dir: str) -> DataFrame:
    run = _Run(spark, "live-stays")
    target = run.out("stays")
    _finish(live_stays.user_stays_stream(_stream(spark, base_dir), target, run.checkpoint, available_now=True))
    return live_stays.current_stays(spark, target)


def live_crowd_now(spark: SparkSession, base_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Per venue, the users who are there at ``as_of`` or at the latest check-in, for a "busy right now" badge."""
    run = _Run(spark, "live-crowd")
    target, clock = run.out("stays"), run.out("clock")
    _finish(live_stays.user_stays_stream(_stream(spark, base_dir), target, run.checkpoint, available_now=True, clock=clock))
    return live_stays.live_crowd(spark, target, clock, as_of=as_of)


def user_stays_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stays of the stream check-ins, corrected by late check-ins."""
    return _stream_stays(spark, base_dir)


def crowded_venues_stream(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Top ``n`` venues per fifteen-minute window by distinct users staying."""
    return stays.crowded_venues(_stream_stays(spark, base_dir), "15 minutes", n)


def friends_here_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each live check-in, the people its user follows who are at the same venue at that moment."""
    return stays.friends_here(_stream_stays(spark, base_dir), Tables(spark, base_dir).friendships)


# Pushes and monitors ---------------------------------------------------------------------

def late_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check-ins received more than a minute after they were created."""
    run = _Run(spark, "late-messages")
    target = run.out("late")
    stream = live.late_messages(msg.parse_checkin_messages(_stream(spark, base_dir)))
    _finish(live.to_files(stream, target, run.checkpoint, available_now=True))
    return spark.read.schema(stream.schema).parquet(target)


def live_recommendations_stream(spark: SparkSession, base_dir: str, threshold: float = 3.5, n: int = 10) -> DataFrame:
    """For each stream check-in, its user's recommendations except the venue entered."""
    t = Tables(spark, base_dir)
    run = _Run(spark, "live-recommendations")
    recs_path = run.out("recommendations")
    rankings.venue_recommendations(t.friendships, t.ratings, threshold, n).write.parquet(recs_path)
    recs = live.static_dimension(spark.read.parquet(recs_path))
    target = run.out("pushes")
    stream = live.live_recommendations(msg.parse_checkin_messages(_stream(spark, base_dir)), recs)
    _finish(live.to_files(stream, target, run.checkpoint, available_now=True))
    return spark.read.schema(stream.schema).parquet(target)


def heavy_hitter_venues_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Venues holding at least 1% of stream check-ins, with estimated counts."""
    run = _Run(spark, "heavy-hitters")
    target = run.out("summary")
    _finish(live.heavy_hitter_stream(_stream(spark, base_dir), target, run.checkpoint, available_now=True))
    return live.read_heavy_hitters(spark, target)
