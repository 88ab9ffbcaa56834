"""Approximate answers with bounded error: distinct counts and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuepulse.functions import utc_date


def _estimate(column: str, lg_k: int):
    """Distinct count from a theta sketch built map-side; exact while a group fits the sketch."""
    return F.theta_sketch_estimate(F.theta_sketch_agg(column, lg_k)).cast("long")


def daily_active_users_approx(checkins: DataFrame, lg_k: int = 16) -> DataFrame:
    """(day, users_estimate): sketched users per UTC day, exact up to 2^16 users and within 2% beyond."""
    day = utc_date(F.col("created_at")).alias("day")
    return checkins.groupBy(day).agg(_estimate("user_id", lg_k).alias("users_estimate"))


def venue_distinct_visitors_approx(checkins: DataFrame, lg_k: int = 14) -> DataFrame:
    """(venue_id, visitors_estimate): sketched visitors per venue, exact up to 2^14 and within 5% beyond."""
    return checkins.groupBy("venue_id").agg(_estimate("user_id", lg_k).alias("visitors_estimate"))


def merge_frequent_items(summary: DataFrame | None, batch_counts: DataFrame, k: int) -> DataFrame:
    """Merge exact per-key counts (key, count) into a frequent-items summary of at most ``k`` keys.

    Misra-Gries merge: add the counts, subtract the (k+1)-th largest count and
    keep the keys still above zero. Each estimate undercounts its key by at
    most total / (k + 1) and never overcounts. Counts are added on the cluster
    and only the ``k + 1`` largest reach the driver, so the summary stays bounded.
    """
    combined = batch_counts if summary is None else summary.unionByName(batch_counts)
    totals = combined.groupBy("key").agg(F.sum("count").cast("long").alias("count"))
    top = totals.orderBy(F.desc("count"), F.asc("key")).limit(k + 1).collect()
    cut = top[k]["count"] if len(top) > k else 0
    kept = [(r["key"], r["count"] - cut) for r in top[:k] if r["count"] > cut]
    return batch_counts.sparkSession.createDataFrame(kept, "key bigint, count bigint")


def heavy_hitters(summary: DataFrame, total: int, k: int, share: float = 0.01) -> DataFrame:
    """Keys whose true count may reach ``share`` of ``total``, with estimated counts.

    Estimates undercount by at most total / (k + 1); a key is reported when
    its estimate reaches share * total minus that bound, which keeps every
    true heavy hitter.
    """
    slack = total / (k + 1)
    return summary.where(F.col("count") >= share * total - slack)
