"""Locals and tourists: labelling check-ins by the distance from home."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuepulse.functions import haversine_km, utc_date
from venuepulse.operators.rankings import top_n

VISITOR_GROUPS = ("local", "tourist", "unknown")


def label_visitors(checkins: DataFrame, members: DataFrame, venues: DataFrame, radius_km: float = 50.0) -> DataFrame:
    """Check-ins at known venues with ``visitor_group`` and all check-in columns.

    ``local`` when the member's home is within ``radius_km`` of the venue,
    ``tourist`` when farther, ``unknown`` when the member or a coordinate is
    missing. Works on a stream with static member and venue tables.
    """
    spots = venues.select("venue_id", F.col("latitude").alias("_vlat"), F.col("longitude").alias("_vlon"))
    homes = members.select("user_id", F.col("home_latitude").alias("_hlat"),
                           F.col("home_longitude").alias("_hlon"))
    distance = haversine_km(F.col("_hlat"), F.col("_hlon"), F.col("_vlat"), F.col("_vlon"))
    group = (F.when(distance.isNull(), F.lit("unknown"))
             .when(distance <= radius_km, F.lit("local"))
             .otherwise(F.lit("tourist")))
    return (
        checkins.join(spots, "venue_id").join(homes, "user_id", "left")
        .withColumn("visitor_group", group)
        .drop("_vlat", "_vlon", "_hlat", "_hlon")
    )


def classify_visitors(checkins: DataFrame, members: DataFrame, venues: DataFrame,
                      radius_km: float = 50.0) -> DataFrame:
    """(checkin_id, user_id, venue_id, created_at, visitor_group) per joined check-in."""
    return label_visitors(checkins, members, venues, radius_km).select(
        "checkin_id", "user_id", "venue_id", "created_at", "visitor_group")


def venue_local_share(classified: DataFrame) -> DataFrame:
    """Per venue: locals, tourists, unknowns and locals / (locals + tourists)."""
    g = F.col("visitor_group")
    counts = classified.groupBy("venue_id").agg(
        F.count_if(g == "local").alias("locals"),
        F.count_if(g == "tourist").alias("tourists"),
        F.count_if(g == "unknown").alias("unknowns"),
    )
    known = F.col("locals") + F.col("tourists")
    return counts.withColumn("local_share", F.when(known > 0, F.col("locals") / known).cast("double"))


def top_venues_by_visitor_group(classified: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` venues for each visitor group by check-ins."""
    counts = classified.groupBy("visitor_group", "venue_id").agg(F.count(F.lit(1)).alias("visits"))
    return top_n(counts, ["visitor_group"], [F.desc("visits"), F.asc("venue_id")], n).select(
        "visitor_group", "rank", "venue_id", "visits")


def _on_earth(latitude: str, longitude: str) -> Column:
    """Whether both coordinates are there and in range; NaN is not."""
    return F.coalesce(F.col(latitude).between(-90, 90) & F.col(longitude).between(-180, 180), F.lit(False))


def member_home_estimates(members: DataFrame, checkins: DataFrame) -> DataFrame:
    """(user_id, home_latitude, home_longitude, days, visits) of members without a full home position.

    The home is the middle of the check-ins in the map cell, an eighth of a degree wide, that the
    member visited on most days; ties go to more check-ins, then to the lower cell. Replayed
    check-ins count once, and times before 2000 come from clocks that were reset. Positions are
    added as decimals, so that the order of rows changes nothing.
    """
    homeless = members.where(~_on_earth("home_latitude", "home_longitude")).select("user_id")
    visits = (
        checkins.where(_on_earth("latitude", "longitude") & (F.unix_micros("created_at") >= 946_684_800_000_000))
        .join(homeless, "user_id", "left_semi").distinct()
    )
    cell = [F.floor(F.col("latitude") * 8).alias("y"), F.floor(F.col("longitude") * 8).alias("x")]
    days = visits.groupBy("user_id", *cell, utc_date(F.col("created_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("visits"), *[F.sum(F.col(c).cast("decimal(18,10)")).alias(c) for c in ("latitude", "longitude")])
    cells = days.groupBy("user_id", "y", "x").agg(
        F.count(F.lit(1)).alias("days"), *[F.sum(c).alias(c) for c in ("visits", "latitude", "longitude")])
    home = F.max_by(F.struct("latitude", "longitude", "days", "visits"), F.struct("days", "visits", -F.col("y"), -F.col("x")))
    return cells.groupBy("user_id").agg(home.alias("home")).select(
        "user_id", *[(F.col(f"home.{c}").cast("double") / F.col("home.visits")).alias(f"home_{c}") for c in ("latitude", "longitude")],
        "home.days", "home.visits")


def with_estimated_homes(members: DataFrame, estimates: DataFrame) -> DataFrame:
    """``members`` with the estimated home where theirs is incomplete, or none without an estimate; for :func:`label_visitors`."""
    guess = estimates.select("user_id", F.struct("home_latitude", "home_longitude").alias("_guess"))
    given = _on_earth("home_latitude", "home_longitude")
    return members.join(guess, "user_id", "left").select(*[
        F.when(given, F.col(c)).otherwise(F.col(f"_guess.{c}")).alias(c) if c in ("home_latitude", "home_longitude") else c
        for c in members.columns])
