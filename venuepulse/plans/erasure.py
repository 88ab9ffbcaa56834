"""Erasure of closed accounts from the stored tables and from what was computed with their ratings.

The tables that name people are stored together, as one version that readers switch to at once.
An erasure writes the next version without the erased accounts. Of the friend averages only those of
their followers are computed again. Earlier versions still hold the accounts; :func:`outdated_versions`
lists their folders for the storage's own deletion, because this library deletes nothing that an earlier
run has written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuepulse.operators import social
from venuepulse.sources.scratch import stored
from venuepulse.sources.sinks import latest_version, write_together

# The columns of each stored table that name a person.
PERSON_COLUMNS = {
    "members": ["user_id"],
    "friendships": ["friend_id", "user_id"],
    "ratings": ["user_id"],
    "checkins": ["user_id"],
    "friend_rating_rows": ["friend_id", "user_id"],
    "friend_averages": ["user_id"],
}


def store_people(members: DataFrame, friendships: DataFrame, ratings: DataFrame, checkins: DataFrame, target: str) -> None:
    """Store the four tables with the friend rating rows and friend averages that follow from them."""
    write_together({
        "members": members, "friendships": friendships, "ratings": ratings, "checkins": checkins,
        "friend_rating_rows": social.friend_rating_rows(friendships, ratings),
        "friend_averages": social.friend_averages(friendships, ratings),
    }, target)


def read_people(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The stored tables by name, all of the same version."""
    version = latest_version(spark, target)
    return {name: spark.read.parquet(f"{target}/version={version}/{name}") for name in PERSON_COLUMNS}


def _naming(table: DataFrame, columns: list[str], ids: DataFrame, how: str) -> DataFrame:
    for column in columns:
        table = table.join(ids.select(F.col("user_id").alias(column)), column, how).select(table.columns)
    return table


def erase_accounts(spark: SparkSession, requests: DataFrame, target: str) -> DataFrame:
    """Remove every row that names a ``user_id`` of ``requests``, correct the friend averages and return them.

    The result equals averages computed anew from the remaining rows. Unknown, null and repeated ids change
    nothing, and a request that was carried out before writes no new version. A run that dies leaves the tables
    as they were.
    """
    ids = stored(requests.select("user_id").where("user_id IS NOT NULL").distinct(), "erased-ids")
    old = read_people(spark, target)
    named = [_naming(old[name], [column], ids, "left_semi").select(F.lit(1))
             for name, columns in PERSON_COLUMNS.items() for column in columns]
    if reduce(DataFrame.unionByName, named).isEmpty():
        return old["friend_averages"]
    kept = {name: _naming(old[name], columns, ids, "left_anti") for name, columns in PERSON_COLUMNS.items()}
    followers = stored(_naming(old["friendships"], ["friend_id"], ids, "left_semi").select("user_id").distinct(), "followers")
    theirs = kept["friendships"].join(followers, "user_id", "left_semi")
    kept["friend_averages"] = kept["friend_averages"].join(followers, "user_id", "left_anti").unionByName(
        social.friend_averages(theirs, kept["ratings"]))
    write_together(kept, target)
    return read_people(spark, target)["friend_averages"]


def outdated_versions(spark: SparkSession, target: str) -> list[str]:
    """Folders of earlier versions, which may still name erased accounts and are to be deleted by the storage."""
    return [f"{target}/version={version}" for version in range(1, latest_version(spark, target) or 1)]
