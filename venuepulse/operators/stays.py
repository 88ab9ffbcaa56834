"""Stays: how long each check-in lasts, and how crowded venues are over time.

A stay opens at a check-in and ends at the same user's next check-in (order
``created_at, checkin_id, venue_id``) or after ``max_stay``, whichever comes first.

Only a successor less than ``max_stay`` later can end a stay early, so the
per-user ordering is cut into (user, day) chunks: each chunk is ordered on
its own and also receives, as look-ahead rows, copies of the next chunk's
check-ins from its first ``max_stay``. One very active user is thus spread
over many tasks, with one scan and one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuepulse.functions.time import interval_micros
from venuepulse.operators.rankings import top_n

_MICROS = 1_000_000


def user_stays(checkins: DataFrame, max_stay: str = "2 hours", chunk: str = "1 day") -> DataFrame:
    """(checkin_id, user_id, venue_id, stay_start, stay_end); empty stays dropped."""
    max_us = interval_micros(max_stay)
    chunk_us = interval_micros(chunk)
    if chunk_us < max_us:
        raise ValueError("chunk must be at least max_stay")
    t = F.unix_micros("created_at")
    own_chunk = F.floor(t / F.lit(chunk_us))
    early = (t - own_chunk * F.lit(chunk_us)) < F.lit(max_us)
    own = F.struct(own_chunk.alias("chunk"), F.lit(True).alias("own"))
    ahead = F.struct((own_chunk - 1).alias("chunk"), F.lit(False).alias("own"))
    rows = checkins.select(
        "checkin_id", "user_id", "venue_id", "created_at",
        F.explode(F.when(early, F.array(own, ahead)).otherwise(F.array(own))).alias("_copy"))
    w = Window.partitionBy("user_id", "_copy.chunk").orderBy("created_at", "checkin_id", "venue_id")
    cap = F.timestamp_micros(t + F.lit(max_us))
    stays = rows.select(
        "checkin_id", "user_id", "venue_id", F.col("_copy.own").alias("_own"),
        F.col("created_at").alias("stay_start"),
        F.least(F.coalesce(F.lead("created_at").over(w), cap), cap).alias("stay_end"))
    return stays.where(F.col("_own") & (F.col("stay_end") > F.col("stay_start"))).drop("_own")


def stay_windows(stays: DataFrame, size: str = "1 hour", slide: str | None = None) -> DataFrame:
    """Each stay once per window it overlaps, with the overlap in microseconds.

    Windows last ``size`` and start every ``slide`` (tumbling when ``slide``
    is None), aligned to 1970-01-01 UTC. A stay of at most ``max_stay``
    touches at most (max_stay + size) / slide windows, so the explode is
    bounded.
    """
    size_us = interval_micros(size)
    slide_us = size_us if slide is None else interval_micros(slide)
    start_us, end_us = F.unix_micros("stay_start"), F.unix_micros("stay_end")
    first = (F.floor((start_us - F.lit(size_us)) / F.lit(slide_us)) + F.lit(1)) * F.lit(slide_us)
    last = F.floor((end_us - F.lit(1)) / F.lit(slide_us)) * F.lit(slide_us)
    exploded = stays.select("user_id", "venue_id", start_us.alias("_s"), end_us.alias("_e"),
                            F.explode(F.sequence(first, last, F.lit(slide_us))).alias("_w"))
    overlap = F.least("_e", F.col("_w") + F.lit(size_us)) - F.greatest("_s", "_w")
    return exploded.select(
        F.timestamp_micros("_w").alias("window_start"), "user_id", "venue_id",
        overlap.alias("micros"))


def crowded_venues(stays: DataFrame, size: str = "1 hour", n: int = 10, slide: str | None = None) -> DataFrame:
    """Per window: top ``n`` venues by distinct users staying, then by time spent."""
    per_venue = stay_windows(stays, size, slide).groupBy("window_start", "venue_id").agg(
        F.count_distinct("user_id").alias("users"), F.floor(F.sum("micros") / F.lit(_MICROS)).cast("long").alias("seconds"))
    return top_n(per_venue, ["window_start"], [F.desc("users"), F.desc("seconds"), F.asc("venue_id")], n).select(
        "window_start", "rank", "venue_id", "users", "seconds")


def crowd_at(stays: DataFrame, moment: Column) -> DataFrame:
    """Per venue the distinct users whose stay covers ``moment``: (venue_id, users, as_of)."""
    return stays.where((F.col("stay_start") <= moment) & (F.col("stay_end") > moment)).groupBy("venue_id").agg(
        F.count_distinct("user_id").alias("users")).withColumn("as_of", moment)


def friends_here(stays: DataFrame, friendships: DataFrame, max_stay: str = "2 hours") -> DataFrame:
    """For each arrival, the followed people who are at the venue then: (user_id, arrived_at, friend_id, venue_id, friend_since).

    ``max_stay`` must be what the stays were cut with. Time is cut into slots of that length, so whoever is
    still there arrived in the same slot or the one before, and the join needs equal keys only. A widely
    followed person's rows are spread over venues and slots.
    """
    slot = F.floor(F.unix_micros("stay_start") / F.lit(interval_micros(max_stay)))
    edges = friendships.where("friend_id <> user_id").select("friend_id", "user_id").distinct()
    arrivals = stays.select("user_id", "venue_id", F.col("stay_start").alias("arrived_at"), slot.alias("slot")).join(edges, "user_id")
    present = stays.select(F.col("user_id").alias("friend_id"), "venue_id", F.col("stay_start").alias("friend_since"), "stay_end",
                           F.explode(F.array(slot, slot + 1)).alias("slot"))
    together = arrivals.join(present, ["friend_id", "venue_id", "slot"]).where("friend_since <= arrived_at AND arrived_at < stay_end")
    return together.select("user_id", "arrived_at", "friend_id", "venue_id", "friend_since")


def stay_length_quantiles(stays: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per venue: exact stay count and approximate median and 90th percentile length.

    ``percentile_approx`` keeps a bounded summary per venue and merges partial
    summaries, so the hot venue needs no single-task sort; its rank error is
    at most stays / accuracy.
    """
    length = (F.unix_micros("stay_end") - F.unix_micros("stay_start")) / F.lit(float(_MICROS))
    q = F.percentile_approx(length, [0.5, 0.9], accuracy)
    return stays.groupBy("venue_id").agg(F.count(F.lit(1)).alias("stays"), q.alias("q")).select(
        "venue_id", "stays", F.col("q")[0].cast("double").alias("p50_seconds"),
        F.col("q")[1].cast("double").alias("p90_seconds"))
