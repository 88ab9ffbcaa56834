"""Venue traffic: visit counts, totals, tiers, time profiles and position checks.

Counts are aggregated before any join with the venue dimension, so a join
sees one row per venue (or per venue and day) rather than one per check-in,
and the hot transit hub's rows are reduced map-side by partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuepulse.functions import category_key, crowd_tier, haversine_km, hour_of_day, intensity, utc_date, within_box

# The city box the project's inputs were cut to: south, north, west, east (degrees, inclusive).
CITY_BOX = (37.70, 37.83, -122.52, -122.35)


def visit_counts(checkins: DataFrame) -> DataFrame:
    """(venue_id, visits): check-in rows per venue, replays and unknown venues included."""
    return checkins.groupBy("venue_id").agg(F.count(F.lit(1)).alias("visits"))


def known_venue_visits(checkins: DataFrame, venues: DataFrame) -> DataFrame:
    """Visit counts of venues present in the dimension."""
    return visit_counts(checkins).join(venues.select("venue_id"), "venue_id", "left_semi")


def locate_visits(visits: DataFrame, venues: DataFrame) -> DataFrame:
    """Counts with the venue's coordinates; venues missing from the dimension drop out."""
    return visits.join(venues.select("venue_id", "latitude", "longitude"), "venue_id")


def total_visits(stored: DataFrame) -> DataFrame:
    """Sum stored per-batch counts per venue, carrying the newest batch's coordinates."""
    return stored.groupBy("venue_id").agg(
        F.sum("visits").cast("long").alias("visits"),
        F.max_by(F.struct("latitude", "longitude"), "batch_id").alias("pos"),
    ).select("venue_id", "visits", "pos.latitude", "pos.longitude")


def busiest_venues(totals: DataFrame, n: int = 500) -> DataFrame:
    """The ``n`` venues with the most visits, ties to the lower id, with ``rank``.

    Planned as a top-k (each task keeps its best n) rather than a full sort.
    """
    top = totals.orderBy(F.desc("visits"), F.asc("venue_id")).limit(n)
    w = Window.orderBy(F.desc("visits"), F.asc("venue_id"))
    return top.withColumn("rank", F.row_number().over(w).cast("long"))


def traffic_map(totals: DataFrame, n: int = 500) -> DataFrame:
    """The dashboard's busiest venues with coordinates and a six-level crowd tier."""
    return busiest_venues(totals, n).select(
        "rank", "venue_id", "visits", "latitude", "longitude", crowd_tier(F.col("visits")).alias("tier"))


def traffic_intensity_map(totals: DataFrame, n: int = 500) -> DataFrame:
    """The busiest venues with visits scaled to 0..1 among the returned rows."""
    top = busiest_venues(totals, n)
    everything = Window.partitionBy()  # at most n rows after the limit
    return top.select(
        "venue_id", "visits", "latitude", "longitude",
        intensity(F.col("visits"), F.min("visits").over(everything),
                  F.max("visits").over(everything)).alias("intensity"))


def crowd_tier_histogram(checkins: DataFrame, venues: DataFrame) -> DataFrame:
    """Venues per crowd tier 0..5 by historical check-ins; empty tiers count 0."""
    spark = checkins.sparkSession
    tiers = (
        known_venue_visits(checkins, venues)
        .groupBy(crowd_tier(F.col("visits")).alias("tier")).agg(F.count(F.lit(1)).alias("venues"))
    )
    all_tiers = spark.range(6).select(F.col("id").cast("int").alias("tier"))
    return all_tiers.join(tiers, "tier", "left").select(
        "tier", F.coalesce("venues", F.lit(0)).cast("long").alias("venues"))


def daily_venue_visits(checkins: DataFrame) -> DataFrame:
    """(day, venue_id, visits) by the UTC date of the check-in."""
    return checkins.groupBy(utc_date(F.col("created_at")).alias("day"), "venue_id").agg(
        F.count(F.lit(1)).alias("visits"))


def venue_hourly_profile(checkins: DataFrame) -> DataFrame:
    """(venue_id, hour, visits) by the UTC hour of the check-in."""
    return checkins.groupBy("venue_id", hour_of_day(F.col("created_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("visits"))


def category_daily_visits(checkins: DataFrame, venues: DataFrame) -> DataFrame:
    """(day, category_key, visits) at known venues; counted per venue and day first."""
    keyed = venues.select("venue_id", category_key("category").alias("category_key"))
    return (
        daily_venue_visits(checkins).join(keyed, "venue_id")
        .groupBy("day", "category_key").agg(F.sum("visits").cast("long").alias("visits"))
    )


def daily_active_users(checkins: DataFrame) -> DataFrame:
    """(day, users, checkins): distinct users and distinct check-in ids per UTC day."""
    return checkins.groupBy(utc_date(F.col("created_at")).alias("day")).agg(
        F.count_distinct("user_id").alias("users"), F.count_distinct("checkin_id").alias("checkins"))


def user_checkin_summary(checkins: DataFrame) -> DataFrame:
    """Per user: distinct check-ins and venues, first and last check-in time."""
    return checkins.groupBy("user_id").agg(
        F.count_distinct("checkin_id").alias("checkins"),
        F.count_distinct("venue_id").alias("venues"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )


def venue_distinct_visitors(checkins: DataFrame) -> DataFrame:
    """(venue_id, visitors): exact distinct users per venue."""
    return checkins.groupBy("venue_id").agg(F.count_distinct("user_id").alias("visitors"))


def venue_checkin_centroids(checkins: DataFrame, venues: DataFrame) -> DataFrame:
    """Mean device position per venue and its distance from the listed position."""
    both = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    centroids = checkins.groupBy("venue_id").agg(
        F.count_if(both).alias("located"),
        F.avg(F.when(both, F.col("latitude"))).alias("mean_latitude"),
        F.avg(F.when(both, F.col("longitude"))).alias("mean_longitude"),
    )
    listed = venues.select("venue_id", F.col("latitude").alias("listed_latitude"),
                           F.col("longitude").alias("listed_longitude"))
    return centroids.join(listed, "venue_id", "left").select(
        "venue_id", "located", "mean_latitude", "mean_longitude", "listed_latitude", "listed_longitude",
        haversine_km(F.col("listed_latitude"), F.col("listed_longitude"),
                     F.col("mean_latitude"), F.col("mean_longitude")).alias("offset_km"))


def orphan_checkins(checkins: DataFrame, venues: DataFrame) -> DataFrame:
    """Check-ins at venue ids missing from the dimension, summarised per venue id."""
    return (
        checkins.join(venues.select("venue_id"), "venue_id", "left_anti")
        .groupBy("venue_id").agg(
            F.count(F.lit(1)).alias("checkins"),
            F.count_distinct("user_id").alias("users"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"))
    )


def venues_in_box(venues: DataFrame, south: float = CITY_BOX[0], north: float = CITY_BOX[1],
                  west: float = CITY_BOX[2], east: float = CITY_BOX[3]) -> DataFrame:
    """Venues whose listed position lies in the inclusive box; null positions excluded."""
    return venues.where(within_box(F.col("latitude"), F.col("longitude"), south, north, west, east)).select(
        "venue_id", "latitude", "longitude")


def checkins_in_box(checkins: DataFrame, venues: DataFrame, **box: float) -> DataFrame:
    """Check-ins at venues inside the box, unchanged and never multiplied."""
    return checkins.join(venues_in_box(venues, **box).select("venue_id"), "venue_id", "left_semi").select(
        *checkins.columns)


def weekly_venue_visits(checkins: DataFrame) -> DataFrame:
    """(week_start, venue_id, visits): check-ins per venue and UTC week starting Monday."""
    day = utc_date(F.col("created_at"))
    week = F.date_sub(day, F.pmod(F.datediff(day, F.lit("1970-01-05").cast("date")), F.lit(7)))
    return checkins.groupBy(week.alias("week_start"), "venue_id").agg(F.count(F.lit(1)).alias("visits"))


def venue_visit_trends(checkins: DataFrame) -> DataFrame:
    """Week-over-week visits per venue: this week's, the previous calendar week's (0 if none) and the change.

    Weekly counts are joined to themselves shifted by seven days, so a gap
    week compares with zero rather than with an older week.
    """
    weekly = weekly_venue_visits(checkins)
    previous = weekly.select(F.date_add("week_start", 7).alias("week_start"), "venue_id",
                             F.col("visits").alias("previous_visits"))
    return weekly.join(previous, ["week_start", "venue_id"], "left").select(
        "week_start", "venue_id", "visits",
        F.coalesce("previous_visits", F.lit(0)).cast("long").alias("previous_visits"),
        (F.col("visits") - F.coalesce("previous_visits", F.lit(0))).cast("long").alias("change"))


def map_tiles(totals: DataFrame, deepest: int = 12) -> DataFrame:
    """Visit totals summed into square map cells of 1 / 2^zoom degrees, for zoom levels 0 to ``deepest``.

    Per cell: its venues, their visits and the busiest of them, ties to the lower id. Venues
    without a position on earth are left out.
    """
    placed = totals.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    leveled = placed.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(deepest))))
    width = F.pow(F.lit(2.0), F.col("zoom"))
    cells = leveled.groupBy("zoom", F.floor(F.col("longitude") * width).alias("x"), F.floor(F.col("latitude") * width).alias("y"))
    return cells.agg(F.count(F.lit(1)).alias("venues"), F.sum("visits").alias("visits"),
                     F.min_by("venue_id", F.struct(-F.col("visits"), "venue_id")).alias("busiest_venue_id"))


def against_usual(hourly: DataFrame, checkins: DataFrame) -> DataFrame:
    """Visits per hour and venue (hour_start, venue_id, visits) next to the venue's mean for that hour of day.

    The mean is over all days of the history from 2000 on (earlier times come from reset clocks);
    ``ratio`` is null where the venue was never visited at that hour.
    """
    history = checkins.where(F.unix_micros("created_at") >= 946_684_800_000_000)
    days = history.select(utc_date(F.col("created_at")).alias("day")).distinct().agg(F.count(F.lit(1)).alias("days"))
    usual = history.groupBy("venue_id", hour_of_day(F.col("created_at")).alias("hour")).agg(F.count(F.lit(1)).alias("past"))
    mean = F.coalesce(F.col("past"), F.lit(0)) / F.greatest("days", F.lit(1))
    joined = hourly.withColumn("hour", hour_of_day(F.col("hour_start"))).join(usual, ["venue_id", "hour"], "left").crossJoin(F.broadcast(days))
    return joined.select("hour_start", "venue_id", "visits", mean.alias("usual"),
                         F.when(F.col("past") > 0, F.col("visits") / mean).alias("ratio"))
