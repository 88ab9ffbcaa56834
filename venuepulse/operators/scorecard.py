"""One profile row per venue for venue owners."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuepulse.functions import category_key, crowd_tier
from venuepulse.operators.quality import venue_rating_stats


def venue_scorecard(venues: DataFrame, checkins: DataFrame, ratings: DataFrame) -> DataFrame:
    """Traffic, audience, rating and crowd tier for every venue of the dimension."""
    traffic = checkins.groupBy("venue_id").agg(
        F.count(F.lit(1)).alias("visits"), F.count_distinct("user_id").alias("visitors"))
    stats = venue_rating_stats(ratings).select("venue_id", "raters", "mean_rating")
    visits = F.coalesce("visits", F.lit(0)).cast("long")
    return (
        venues.select("venue_id", category_key("category").alias("category_key"))
        .join(traffic, "venue_id", "left")
        .join(stats, "venue_id", "left")
        .select("venue_id", "category_key", visits.alias("visits"),
                F.coalesce("visitors", F.lit(0)).cast("long").alias("visitors"),
                F.coalesce("raters", F.lit(0)).cast("long").alias("raters"),
                "mean_rating", crowd_tier(visits).alias("tier"))
    )
