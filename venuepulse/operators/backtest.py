"""Do recommendations come true? Recommend from the past, then look for later visits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuepulse.operators.rankings import number_rows, top_n, venue_recommendations
from venuepulse.operators.traffic import visit_counts


def busiest_unrated(users: DataFrame, checkins: DataFrame, ratings: DataFrame, n: int = 10) -> DataFrame:
    """For each of ``users`` the ``n`` busiest venues that they have not rated: user_id, venue_id, rank.

    All users share one ranking. Somebody who rated k venues finds their ``n`` among its first
    n + k places, so no user is paired with all venues.
    """
    places = number_rows(visit_counts(checkins), F.desc("visits"), F.asc("venue_id")).select("place", "venue_id")
    rated = ratings.select("user_id", "venue_id").distinct()
    reach = users.join(rated.groupBy("user_id").agg(F.count(F.lit(1)).alias("k")), "user_id", "left").select(
        "user_id", F.explode(F.sequence(F.lit(1).cast("long"), n + F.coalesce("k", F.lit(0)))).alias("place"))
    free = reach.join(places, "place").join(rated, ["user_id", "venue_id"], "left_anti")
    return top_n(free, ["user_id"], [F.asc("place")], n).select("user_id", "venue_id", "rank")


def recommendation_backtest(checkins: DataFrame, friendships: DataFrame, ratings: DataFrame, cutoff: Column,
                            threshold: float = 3.5, n: int = 10) -> DataFrame:
    """Hits per method and rank: recommendations from before ``cutoff`` whose user checked in there afterwards.

    ``friends`` recommends by friend averages, ``popular`` gives the same users the busiest venues.
    """
    past = ratings.where(F.col("rated_at") < cutoff)
    friends = venue_recommendations(friendships, past, threshold, n).select("user_id", "venue_id", "rank")
    popular = busiest_unrated(friends.select("user_id").distinct(), checkins.where(F.col("created_at") < cutoff), past, n)
    made = friends.withColumn("method", F.lit("friends")).unionByName(popular.withColumn("method", F.lit("popular")))
    later = checkins.where(F.col("created_at") >= cutoff).select("user_id", "venue_id").distinct().withColumn("hit", F.lit(1))
    return made.join(later, ["user_id", "venue_id"], "left").groupBy("method", "rank").agg(
        F.count(F.lit(1)).alias("recommendations"), F.count("hit").alias("hits")).withColumn(
        "hit_rate", F.col("hits") / F.col("recommendations"))
