"""Top-N rankings, verdicts and recommendations.

Every ranking gives a total order with ``row_number`` and breaks its last
tie by ascending ``venue_id``. Counts are aggregated before ranking, and a
filter on the rank lets Spark insert a per-task group limit before the
shuffle, so no group's full list is moved to one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuepulse.functions import category_key
from venuepulse.operators.overlaps import best_reached
from venuepulse.operators.social import friend_averages, share_with_followers
from venuepulse.operators.traffic import visit_counts
from venuepulse.sources.scratch import stored


SPREAD_ROWS = 500_000  # friends' venue counts that one task sums and ranks, about


def top_n(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], n: int,
          rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each group by ``order_by``."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= n)


def number_rows(rows: DataFrame, *order: Column, name: str = "place") -> DataFrame:
    """``rows`` with their place in one order of them all, from 1, without sorting them in one task.

    Each task sorts its own range of the order; only the row counts of the ranges are summed up.
    """
    ranges = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "_range", F.spark_partition_id()).withColumn("_line", F.monotonically_increasing_id()), "sorted-rows")
    counts = ranges.groupBy("_range").agg(F.min("_line").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    shift = counts.select("_range", (F.coalesce(before, F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return ranges.join(shift, "_range").withColumn(name, F.col("_line") + F.col("_shift")).drop("_range", "_line", "_shift")


def top_venues_by_category(checkins: DataFrame, venues: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` venues per normalised category by check-ins (replays counted)."""
    keyed = venues.select("venue_id", category_key("category").alias("category_key"))
    counted = visit_counts(checkins).join(keyed, "venue_id")
    return top_n(counted, ["category_key"], [F.desc("visits"), F.asc("venue_id")], n).select(
        "category_key", "rank", "venue_id", "visits")


def friends_top_venues_by_category(checkins: DataFrame, friendships: DataFrame, venues: DataFrame,
                                   n: int = 10) -> DataFrame:
    """Per user, top ``n`` venues per category by check-ins of the people they follow.

    Check-ins are first counted per (visitor, venue); the distinct edges then
    spread each friend's counts to their followers, and the sums are ranked.
    The counts know their venue's category before they are spread, so what
    reaches a follower is shuffled once, by user, and never by venue, where a
    busy one would fill a task. Groups of users are as large at any input size.
    """
    keyed = venues.groupBy("venue_id", category_key("category").alias("category_key")).agg(F.count(F.lit(1)).alias("copies"))
    per_visitor = checkins.groupBy(F.col("user_id").alias("friend_id"), "venue_id").agg(
        F.count(F.lit(1)).alias("n")).join(keyed, "venue_id")
    edges = friendships.select("friend_id", "user_id").distinct()
    # Repeated visits and edges count here, which at worst makes more tasks; telling them apart would shuffle all visits again.
    followers = friendships.groupBy("friend_id").agg(F.count(F.lit(1)).alias("followers"))
    spread = checkins.groupBy(F.col("user_id").alias("friend_id")).count().join(followers, "friend_id").agg(
        F.sum(F.col("followers") * F.col("count")))
    tasks = (spread.collect()[0][0] or 0) // SPREAD_ROWS + 1
    friend_visits = (
        share_with_followers(edges, per_visitor).repartition(tasks, "user_id")
        .groupBy("user_id", "category_key", "venue_id", "copies").agg(F.sum("n").cast("long").alias("friend_visits"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    )
    return top_n(friend_visits, ["user_id", "category_key"],
                 [F.desc("friend_visits"), F.asc("venue_id")], n).select(
        "user_id", "category_key", "rank", "venue_id", "friend_visits")


def verdicts(averages: DataFrame, threshold: float = 3.5) -> DataFrame:
    """recommend / not_recommend / unknown for each friend average."""
    r = F.col("rating")
    verdict = (F.when(r.isNull(), F.lit("unknown"))
               .when(r >= threshold, F.lit("recommend"))
               .otherwise(F.lit("not_recommend")))
    return averages.select("user_id", "venue_id", "rating", verdict.alias("verdict"))


def venue_verdicts(friendships: DataFrame, ratings: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Verdicts over the friend averages of all users."""
    return verdicts(friend_averages(friendships, ratings), threshold)


def recommend(averages: DataFrame, ratings: DataFrame, threshold: float = 3.5, n: int = 10) -> DataFrame:
    """Each user's top ``n`` unrated venues by friend average at or above ``threshold``.

    Averages equal to within 1e-9 tie and fall back to the lower venue id.
    """
    rated = ratings.select("user_id", "venue_id")
    candidates = (
        averages.where(F.col("rating").isNotNull() & (F.col("rating") >= threshold))
        .join(rated, ["user_id", "venue_id"], "left_anti")
    )
    return top_n(candidates, ["user_id"], [F.desc(F.round("rating", 9)), F.asc("venue_id")], n).select(
        "user_id", "venue_id", "rating", "rank")


def venue_recommendations(friendships: DataFrame, ratings: DataFrame, threshold: float = 3.5,
                          n: int = 10) -> DataFrame:
    """Recommendations from the friend averages of all users."""
    return recommend(friend_averages(friendships, ratings), ratings, threshold, n)


def friend_rating_coverage(averages: DataFrame, ratings: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Per user: venues with a friend average, how many the user rated, how many are recommendable.

    Recommendable venues have a non-null friend average at or above
    ``threshold`` and no rating by the user; this sizes what
    recommendations can reach before the top-N cut.
    """
    rated = ratings.select("user_id", "venue_id").distinct().withColumn("_rated", F.lit(True))
    joined = averages.join(rated, ["user_id", "venue_id"], "left")
    own = F.col("_rated").isNotNull()
    good = F.col("rating").isNotNull() & (F.col("rating") >= threshold)
    return joined.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("friend_rated_venues"),
        F.count_if(own).alias("rated_by_user"),
        F.count_if(good & ~own).alias("recommendable"),
    )


def recommend_by_category(averages: DataFrame, ratings: DataFrame, venues: DataFrame, threshold: float = 3.5,
                          n: int = 10) -> DataFrame:
    """Each user's top ``n`` unrated venues per normalised category, by friend average.

    Same candidates as :func:`recommend` (friend average at or above
    ``threshold``, not rated by the user), at venues of the dimension, ranked
    within (user, category_key).
    """
    keyed = venues.select("venue_id", category_key("category").alias("category_key"))
    candidates = (
        averages.where(F.col("rating").isNotNull() & (F.col("rating") >= threshold))
        .join(ratings.select("user_id", "venue_id"), ["user_id", "venue_id"], "left_anti")
        .join(keyed, "venue_id")
    )
    return top_n(candidates, ["user_id", "category_key"], [F.desc(F.round("rating", 9)), F.asc("venue_id")], n).select(
        "user_id", "category_key", "rank", "venue_id", "rating")


def _most_followed(user: int, followed: np.ndarray, lists: list[np.ndarray], n: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` accounts that are on most of the lists, leaving out ``user`` and those they follow.

    An account that only the longest list names counts once and ranks by its id, so the first few of these are enough.
    """
    longest = max(range(len(lists)), key=lambda i: len(lists[i]))
    long = lists[longest]
    found, common = np.unique(np.concatenate([long[:0], *lists[:longest], *lists[longest + 1:]]), return_counts=True)
    if len(long):
        common = common + (long[np.minimum(np.searchsorted(long, found), len(long) - 1)] == found)
    others = np.setdiff1d(long[:n + len(followed) + 1 + len(found)], found, assume_unique=True)
    found, common = np.append(found, others), np.append(common, np.ones(len(others), np.int64))
    new = ~np.isin(found, np.append(followed, user))
    found, common = found[new], common[new]
    best = np.lexsort((found, -common))[:n]
    return found[best], common[best]


def friend_suggestions(edges: DataFrame, n: int = 10) -> DataFrame:
    """Per user the ``n`` accounts to follow that most of their followed accounts follow.

    ``edges`` must be distinct and free of self loops.
    """
    lists = edges.groupBy(F.col("user_id").alias("via")).agg(F.sort_array(F.collect_list("friend_id")).alias("items"))
    links = edges.select(F.col("user_id").alias("id"), F.col("friend_id").alias("via"))
    return best_reached(links, lists, partial(_most_followed, n=n), {
        "user_id": "bigint", "rank": "int", "suggested_id": "bigint", "common": "bigint"})


def _most_alike(user: int, visited: np.ndarray, others: list[np.ndarray], shares: list[np.ndarray], n: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` venues with the largest sum of shares, leaving out the visited ones; shares count in steps of 1e-17.

    Whole numbers add up to the same score in any order. They are added in two halves, since their sum may need more than 64 bits.
    """
    found, place = np.unique(np.concatenate([visited, *others]), return_inverse=True)
    new = np.ones(len(found), bool)
    new[place[:len(visited)]] = False
    share, place = np.concatenate([visited[:0], *shares]), place[len(visited):]
    high, low = (np.bincount(place, half, len(found)).astype(np.int64)[new] for half in np.divmod(share, 10**9))
    found = found[new]
    billionths = high * 10 + (low + 5 * 10**7 + 50) // 10**8  # half up, also where thirds add up to just below a half
    best = np.lexsort((found, -billionths))[:n]
    return found[best], np.array([(int(h) * 10**9 + int(s)) / 10**17 for h, s in zip(high[best], low[best])], np.float64)


def visit_based_recommendations(checkins: DataFrame, similar: DataFrame, n: int = 10) -> DataFrame:
    """Per user the ``n`` unvisited venues most similar to the visited ones, by ``similar`` (venue_id, other_venue_id, similarity).

    Each group of users is sent a venue's similar venues once, not once per visitor.
    """
    visited = stored(checkins.where("user_id IS NOT NULL AND venue_id IS NOT NULL").select(
        F.col("user_id").alias("id"), F.col("venue_id").alias("via")).distinct(), "visits")
    steps = (F.col("similarity").cast("decimal(20,17)") * F.lit(10**17).cast("decimal(18,0)")).cast("bigint")
    near = F.collect_list(F.struct(F.col("other_venue_id").alias("venue"), steps.alias("share"))).alias("near")
    lists = stored(similar.groupBy(F.col("venue_id").alias("via")).agg(near).select(
        "via", F.col("near.venue").alias("items"), F.col("near.share").alias("shares")), "similar-venues")
    return best_reached(visited, lists, partial(_most_alike, n=n), {
        "user_id": "bigint", "rank": "int", "venue_id": "bigint", "score": "double"})
