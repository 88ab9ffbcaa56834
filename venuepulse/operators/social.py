"""The social graph and friend ratings.

An edge ``(friend_id, user_id)`` means that ``user_id`` follows ``friend_id``.
Friend ratings join each edge to every rating its friend gave. That join fans
out (followers x ratings per friend), and one account may be followed by a
large share of all users. Where only sums are needed, ratings are reduced per
rater and venue and edges are reduced to a multiplicity before joining, so
no detail row is materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuepulse.functions import category_key
from venuepulse.operators.components import connected_components

FOLLOWERS_PER_CHUNK = 10_000


def users_matching(df: DataFrame, fragment: str, column: str = "user_id") -> DataFrame:
    """Rows whose id, written in plain decimal, contains ``fragment`` anywhere."""
    return df.where(F.col(column).cast("string").contains(fragment))


def for_user(df: DataFrame, user_id: int, column: str = "user_id") -> DataFrame:
    """Exact lookup of one user's rows (a number, never a substring)."""
    return df.where(F.col(column) == F.lit(int(user_id)).cast("long"))


def friend_rating_rows(friendships: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every rating by every friend of every user: one row per edge and rating.

    Edges are neither mirrored nor deduplicated and self loops stay, so repeated
    edges and repeated ratings multiply rows; friends who rated nothing give none.
    """
    rated = ratings.select(F.col("user_id").alias("friend_id"), "venue_id", "rating")
    return share_with_followers(friendships.select("friend_id", "user_id"), rated).select(
        "friend_id", "user_id", "venue_id", "rating")


def share_with_followers(edges: DataFrame, per_friend: DataFrame,
                         followers_per_chunk: int = FOLLOWERS_PER_CHUNK) -> DataFrame:
    """Every row of ``per_friend`` once for each edge of its friend (an inner join on friend_id).

    A widely followed friend is split: their edges are dealt over chunks by a hash
    of the follower, and their rows are repeated once per chunk, so many tasks
    share the rows that this friend fans out to.
    """
    chunks = edges.groupBy("friend_id").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(followers_per_chunk)).alias("chunks")).where("chunks > 1")
    count = F.coalesce("chunks", F.lit(1).cast("long"))
    dealt = edges.join(chunks, "friend_id", "left").withColumn("chunk", F.pmod(F.xxhash64("user_id"), count))
    repeated = per_friend.join(chunks, "friend_id", "left").withColumn(
        "chunk", F.explode(F.sequence(F.lit(0).cast("long"), count - 1)))
    return dealt.drop("chunks").join(repeated.drop("chunks"), ["friend_id", "chunk"]).drop("chunk")


def edge_multiplicity(friendships: DataFrame) -> DataFrame:
    """(friend_id, user_id, edges): how many times each directed edge occurs."""
    return friendships.groupBy("friend_id", "user_id").agg(F.count(F.lit(1)).alias("edges"))


def friend_averages(friendships: DataFrame, ratings: DataFrame, fragment: str | None = None) -> DataFrame:
    """Mean friend rating per (user_id, venue_id) over the friend rating rows.

    Weighted exactly as the detail rows: a repeated edge or a repeated rating
    counts each time. Null ratings are skipped; a pair whose rows are all null
    gets a null mean. ``fragment`` keeps only users whose id contains it.
    """
    edges = friendships if fragment is None else users_matching(friendships, fragment)
    return mean_ratings(friend_sums(edges, ratings))


def friend_sums(friendships: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per (user_id, venue_id): sum ``s`` and number ``n`` of the non-null friend ratings.

    Sums of separate sets of ratings add up to the sums of all of them.
    """
    per_rater = ratings.groupBy(F.col("user_id").alias("friend_id"), "venue_id").agg(
        F.sum("rating").alias("rating_sum"), F.count("rating").alias("rating_count"))
    return share_with_followers(edge_multiplicity(friendships), per_rater).groupBy("user_id", "venue_id").agg(
        F.sum(F.col("edges") * F.col("rating_sum")).alias("s"),
        F.sum(F.col("edges") * F.col("rating_count")).alias("n"))


def mean_ratings(sums: DataFrame) -> DataFrame:
    """Friend averages from :func:`friend_sums`; null where no rating is known."""
    return sums.select(
        "user_id", "venue_id",
        F.when(F.col("n") > 0, F.col("s") / F.col("n")).cast("double").alias("rating"))


def locate_ratings(averages: DataFrame, venues: DataFrame) -> DataFrame:
    """Friend averages with their venue's coordinates; unknown venues drop out."""
    return averages.join(venues.select("venue_id", "latitude", "longitude"), "venue_id").select(
        "user_id", "venue_id", "rating", "latitude", "longitude")


def friend_activity(friendships: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per (user, friend): non-null ratings the friend contributed and their mean.

    The mean of one friend's ratings does not depend on how often the edge
    repeats, so ratings are summarised per rater first and no rating row is
    joined to an edge.
    """
    per_rater = ratings.groupBy(F.col("user_id").alias("friend_id")).agg(
        F.sum("rating").alias("s"), F.count("rating").alias("n"))
    return (
        edge_multiplicity(friendships).join(per_rater, "friend_id")
        .select("user_id", "friend_id",
                (F.col("edges") * F.col("n")).alias("ratings"),
                F.when(F.col("n") > 0, F.col("s") / F.col("n")).cast("double").alias("mean_rating"))
    )


def user_category_counts(friendships: DataFrame, ratings: DataFrame, venues: DataFrame) -> DataFrame:
    """Per (user, category_key): friend rating rows at known venues of that category."""
    keyed = venues.select("venue_id", category_key("category").alias("category_key"))
    per_rater = (
        ratings.select(F.col("user_id").alias("friend_id"), "venue_id")
        .join(keyed, "venue_id")
        .groupBy("friend_id", "category_key").agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        share_with_followers(edge_multiplicity(friendships), per_rater)
        .groupBy("user_id", "category_key")
        .agg(F.sum(F.col("edges") * F.col("n")).alias("rows"))
    )


def _incidence(friendships: DataFrame) -> DataFrame:
    """Each non-self edge seen from both ends: (id, other, followed_by_other, follows_other)."""
    edges = friendships.where(F.col("friend_id") != F.col("user_id"))
    return edges.select(
        F.explode(F.array(
            F.struct(F.col("friend_id").alias("id"), F.col("user_id").alias("other"),
                     F.lit(True).alias("in_edge"), F.lit(False).alias("out_edge")),
            F.struct(F.col("user_id").alias("id"), F.col("friend_id").alias("other"),
                     F.lit(False).alias("in_edge"), F.lit(True).alias("out_edge")),
        )).alias("e")
    ).select("e.*")


def friend_degree_stats(friendships: DataFrame) -> DataFrame:
    """Per id: distinct followers, distinct followed ids and mutual friendships.

    Two aggregations and no self-join: pairs (id, other) are reduced first, so
    repeated edges count once and a heavily followed id only sums flags.
    """
    pairs = _incidence(friendships).groupBy("id", "other").agg(
        F.max("in_edge").alias("in_edge"), F.max("out_edge").alias("out_edge"))
    return pairs.groupBy(F.col("id").alias("user_id")).agg(
        F.count_if("in_edge").alias("followers"),
        F.count_if("out_edge").alias("following"),
        F.count_if(F.col("in_edge") & F.col("out_edge")).alias("mutual"),
    )


def reciprocal_friendships(friendships: DataFrame) -> DataFrame:
    """Unordered pairs (user_a < user_b) in which each follows the other."""
    edges = friendships.where(F.col("friend_id") != F.col("user_id"))
    return (
        edges.groupBy(
            F.least("friend_id", "user_id").alias("user_a"),
            F.greatest("friend_id", "user_id").alias("user_b"))
        .agg(F.max(F.col("friend_id") < F.col("user_id")).alias("up"),
             F.max(F.col("friend_id") > F.col("user_id")).alias("down"))
        .where("up AND down")
        .select("user_a", "user_b")
    )


def friendship_cleanup(friendships: DataFrame, members: DataFrame) -> DataFrame:
    """Distinct directed edges between two different known members."""
    known = members.select("user_id").distinct()
    return (
        friendships.where(F.col("friend_id") != F.col("user_id"))
        .select("friend_id", "user_id").distinct()
        .join(known, "user_id", "left_semi")
        .join(known.withColumnRenamed("user_id", "friend_id"), "friend_id", "left_semi")
        .select("friend_id", "user_id")
    )


def friend_candidates(edges: DataFrame) -> DataFrame:
    """(user_id, suggested_id, common): accounts that a user does not follow but ``common`` followed ones do.

    ``edges`` must be distinct and free of self loops. An account with many followers that
    itself follows many fans out over several tasks.
    """
    followed_by_friend = edges.select(F.col("user_id").alias("friend_id"), F.col("friend_id").alias("suggested_id"))
    common = share_with_followers(edges, followed_by_friend).where("suggested_id <> user_id").groupBy(
        "user_id", "suggested_id").agg(F.count(F.lit(1)).alias("common"))
    return common.join(edges.withColumnRenamed("friend_id", "suggested_id"), ["user_id", "suggested_id"], "left_anti")


def friend_circles(friendships: DataFrame) -> DataFrame:
    """Connected components of the undirected graph: (user_id, circle_id, circle_size), named by their smallest id."""
    members = connected_components(friendships.select(F.col("friend_id").alias("a"), F.col("user_id").alias("b")))
    circles = members.groupBy("root").agg(F.min("node").alias("circle_id"), F.count(F.lit(1)).alias("circle_size"))
    return members.join(circles, "root").select(F.col("node").alias("user_id"), "circle_id", "circle_size")
