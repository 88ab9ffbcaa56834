"""A rating predictor: the mean rating, plus how far a user and a venue usually lie from it.

Users and venues are fitted in turns. Each turn takes the other side's effects off the ratings and
averages what is left. Averages over few ratings are drawn towards zero, the more so the less users
(or venues) differ from each other beyond chance. Where they do not differ at all, the model
predicts the mean.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuepulse.sources.scratch import stored

SIDES = ("venue_id", "user_id")


@dataclass(frozen=True)
class RatingModel:
    """``mean`` is None when there was nothing to learn from; the tables hold an id and its effect."""

    mean: float | None
    users: DataFrame
    venues: DataFrame


def _spread(ratings: DataFrame, side: str, count: int, total: float) -> float:
    """How much the true levels of a side vary: the variance between its groups beyond that within them."""
    groups = ratings.groupBy(side).agg(F.count(F.lit(1)).alias("n"), F.avg("off").alias("level"))
    row = groups.agg(F.count(F.lit(1)).alias("groups"), F.sum(F.col("n") * F.col("level") ** 2).alias("between"),
                     F.sum(F.col("n") ** 2).alias("squares")).collect()[0]
    if not 1 < row["groups"] < count:
        return 0.0
    within = (total - row["between"]) / (count - row["groups"])
    usual_size = (count - row["squares"] / count) / (row["groups"] - 1)
    return max(0.0, (row["between"] / (row["groups"] - 1) - within) / usual_size)


def fit_rating_model(ratings: DataFrame, rounds: int = 5) -> RatingModel:
    """Learn from (user_id, venue_id, rating); rows with a null rating are left out."""
    known = ratings.where(F.col("rating").isNotNull()).select("user_id", "venue_id", "rating")
    count, mean = known.agg(F.count(F.lit(1)), F.avg("rating")).collect()[0]
    off = stored(known.select("user_id", "venue_id", (F.col("rating") - F.lit(mean or 0.0)).alias("off")), "rating-offsets")
    total = off.agg(F.sum(F.col("off") ** 2)).collect()[0][0] or 0.0
    spread = {side: _spread(off, side, count, total) for side in SIDES}
    chance = max(total / max(count, 1) - sum(spread.values()), 0.01 * total / max(count, 1)) or 1.0
    effects = {side: off.select(side).distinct().withColumn("effect", F.lit(0.0)) for side in SIDES}
    for _ in range(rounds):
        for side, other in (SIDES, SIDES[::-1]):
            weight = F.lit(spread[side] / chance)
            left = off.join(effects[other], other).groupBy(side).agg(
                F.sum(F.col("off") - F.col("effect")).alias("sum"), F.count(F.lit(1)).alias("n"))
            effects[side] = stored(left.select(side, (weight * F.col("sum") / (weight * F.col("n") + 1)).alias("effect")), "rating-effects")
    return RatingModel(mean, effects["user_id"], effects["venue_id"])


def predict_ratings(pairs: DataFrame, model: RatingModel, lowest: float = 1.0, highest: float = 5.0) -> DataFrame:
    """``pairs`` (with user_id and venue_id) and a prediction; users and venues not seen before count as average."""
    users = model.users.withColumnRenamed("effect", "_user")
    venues = model.venues.withColumnRenamed("effect", "_venue")
    level = F.lit(model.mean).cast("double") + F.coalesce("_user", F.lit(0.0)) + F.coalesce("_venue", F.lit(0.0))
    within = F.when(level.isNotNull(), F.greatest(F.lit(lowest), F.least(F.lit(highest), level)))
    return pairs.join(users, "user_id", "left").join(venues, "venue_id", "left").withColumn("prediction", within).drop("_user", "_venue")
