"""Data quality: replays, defect counts, conformed dimensions, rating validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuepulse.functions import category_key, clean_text

# Check-ins stamped before this instant come from a reset device clock.
CLOCK_RESET_BEFORE = "2000-01-01 00:00:00"


def checkin_dedup(checkins: DataFrame) -> DataFrame:
    """One row per check-in id; replays are exact copies, so any copy is kept."""
    return checkins.dropDuplicates(["checkin_id"])


def checkin_quality_report(checkins: DataFrame, venues: DataFrame, members: DataFrame) -> DataFrame:
    """Five rows (issue, rows): replay, unknown_venue, unknown_user, missing_position, clock_reset.

    Each issue is a one-row aggregate; rows are reduced per venue and per user
    before the anti-joins with the dimensions. Each issue's scan reads only
    its own columns (ids, venue ids, user ids, positions and times), so the
    Parquet reads add up to about one pass over the columns involved.
    """
    reset_at = F.to_timestamp(F.lit(CLOCK_RESET_BEFORE + "Z"), "yyyy-MM-dd HH:mm:ssX")
    flat = checkins.agg(
        F.count_if(F.col("latitude").isNull() | F.col("longitude").isNull()).alias("missing_position"),
        F.count_if(F.col("created_at") < reset_at).alias("clock_reset"),
    )
    replay = checkins.groupBy("checkin_id").agg(F.count(F.lit(1)).alias("n")).agg(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("rows"))
    unknown_venue = (
        checkins.groupBy("venue_id").agg(F.count(F.lit(1)).alias("n"))
        .join(venues.select("venue_id"), "venue_id", "left_anti")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"))
    )
    unknown_user = (
        checkins.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
        .join(members.select("user_id"), "user_id", "left_anti")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"))
    )
    parts = [
        replay.select(F.lit("replay").alias("issue"), "rows"),
        unknown_venue.select(F.lit("unknown_venue").alias("issue"), "rows"),
        unknown_user.select(F.lit("unknown_user").alias("issue"), "rows"),
        flat.select(F.lit("missing_position").alias("issue"), F.col("missing_position").alias("rows")),
        flat.select(F.lit("clock_reset").alias("issue"), F.col("clock_reset").alias("rows")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("issue", F.col("rows").cast("long").alias("rows"))


def checkin_preview(checkins: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` check-ins by (created_at, checkin_id), numbered from 1."""
    order = [F.asc("created_at"), F.asc("checkin_id")]
    top = checkins.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      *checkins.columns)


def venue_dimension_conform(venues: DataFrame) -> DataFrame:
    """Venues under one schema: stripped names, a category key and coordinates.

    Idempotent: conforming the output again changes nothing.
    """
    category = "category_key" if "category_key" in venues.columns else "category"
    return venues.select(
        "venue_id",
        clean_text("venue_name").alias("venue_name"),
        category_key(category).alias("category_key"),
        "latitude", "longitude",
    )


def rating_quarantine(ratings: DataFrame, venues: DataFrame) -> DataFrame:
    """Every rating with ``reason``: null_rating, out_of_range, unknown_venue or null (usable)."""
    known = venues.select("venue_id", F.lit(True).alias("_known"))
    return ratings.join(known, "venue_id", "left").select(
        "user_id", "venue_id", "rating", "rated_at",
        F.when(F.col("rating").isNull(), F.lit("null_rating"))
        .when((F.col("rating") < 1) | (F.col("rating") > 5), F.lit("out_of_range"))
        .when(F.col("_known").isNull(), F.lit("unknown_venue"))
        .alias("reason"),
    )


def ratings_latest(ratings: DataFrame) -> DataFrame:
    """Each user's current rating per venue: the latest event wins.

    At equal times a non-null rating beats null and then the greater rating
    wins, so exact repeats collapse and the merge is idempotent.
    """
    best = F.max(F.struct(
        F.col("rated_at").alias("t"),
        F.col("rating").isNotNull().alias("has"),
        F.col("rating").alias("r"),
    )).alias("best")
    return ratings.groupBy("user_id", "venue_id").agg(best).select(
        "user_id", "venue_id", F.col("best.r").alias("rating"), F.col("best.t").alias("rated_at"))


def valid_current_ratings(ratings: DataFrame) -> DataFrame:
    """Current ratings whose score lies in 1..5."""
    return ratings_latest(ratings).where(F.col("rating").between(1, 5))


def venue_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per venue: raters, mean score and five-star count over valid current ratings."""
    return valid_current_ratings(ratings).groupBy("venue_id").agg(
        F.count(F.lit(1)).alias("raters"),
        F.avg("rating").alias("mean_rating"),
        F.count_if(F.col("rating") == 5).alias("five_star"),
    )
