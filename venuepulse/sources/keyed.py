"""Keyed tables whose updates rewrite only what they touch.

Parquet has no MERGE. Rows are dealt over buckets by a hash of their first key, and an upsert
writes a new copy of only those buckets that receive rows, as ``<target>/version=<n>/bucket=<b>``.
Then one file in ``<target>/_commits`` names the buckets of that version, which switches readers to
all of them at once. A write that died before is never read. Nothing is deleted, and one writer per
table is assumed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuepulse.sources.scratch import stored
from venuepulse.sources.sinks import is_existing_path, no_table_yet

BUCKETS = 64


def _commits(spark: SparkSession, target: str) -> tuple[dict[int, int], int | None]:
    """The newest version of every bucket, and how many buckets the table has (None before its first write)."""
    try:
        log = spark.read.schema("version int, bucket int, buckets int").parquet(f"{target}/_commits")
        rows = log.groupBy("bucket", "buckets").agg(F.max("version").alias("version")).collect()  # one per bucket
    except AnalysisException as exc:
        if not no_table_yet(exc):
            raise
        rows = []
    return {r["bucket"]: r["version"] for r in rows}, rows[0]["buckets"] if rows else None


def _read(spark: SparkSession, target: str, versions: dict[int, int], schema) -> DataFrame:
    paths = [f"{target}/version={version}/bucket={bucket}" for bucket, version in sorted(versions.items())]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_keyed(spark: SparkSession, target: str, schema) -> DataFrame:
    """All current rows of a keyed table; none before its first write."""
    return _read(spark, target, _commits(spark, target)[0], schema)


def upsert(rows: DataFrame, target: str, keys: Sequence[str], buckets: int = BUCKETS) -> None:
    """New rows replace old rows with equal keys; others stay.

    ``rows`` must hold each key once and is computed once. The first write fixes the number of
    ``buckets``; choose it so that a bucket is about what one task can write. Within a file rows are sorted by key.
    """
    spark = rows.sparkSession
    versions, fixed = _commits(spark, target)
    buckets = fixed or buckets
    new = stored(rows.withColumn("bucket", F.pmod(F.xxhash64(keys[0]), F.lit(buckets)).cast("int")), "upserted-rows")
    touched = [r["bucket"] for r in new.select("bucket").distinct().collect()]
    if not touched:
        return
    old = _read(spark, target, {b: v for b, v in versions.items() if b in touched}, rows.schema).withColumn(
        "bucket", F.pmod(F.xxhash64(keys[0]), F.lit(buckets)).cast("int"))
    values = [c for c in rows.columns if c not in keys]
    both = old.withColumn("_new", F.lit(False)).unionByName(new.withColumn("_new", F.lit(True)))
    merged = both.groupBy("bucket", *keys).agg(F.max_by(F.struct(*values), "_new").alias("_row")).select(
        "bucket", *keys, *[F.col("_row")[c].alias(c) for c in values])
    ordered = merged.hint("rebalance", "bucket").sortWithinPartitions("bucket", *keys)
    version = max(versions.values(), default=0) + 1
    while True:
        try:
            ordered.write.mode("errorifexists").partitionBy("bucket").parquet(f"{target}/version={version}")
            break
        except AnalysisException as exc:
            if not is_existing_path(exc):
                raise
            version += 1  # left behind by a write that did not commit
    log = spark.createDataFrame([(version, bucket, buckets) for bucket in touched], "version int, bucket int, buckets int")
    log.coalesce(1).write.mode("append").parquet(f"{target}/_commits")
