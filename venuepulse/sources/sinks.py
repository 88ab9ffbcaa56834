"""Writers: versioned keyed tables, per-batch stream partitions, exports, replays.

Parquet has no MERGE, and a job must not overwrite the files it is reading.
A keyed table is therefore a folder of versions, ``<target>/version=<n>``. A
write creates the next version next to the old ones and, once its files are
committed, appends the version number to the hidden ``<target>/_commits``
log; readers take the newest committed version. A write that died half-way
is never read, and its folder number is skipped by the next write. Nothing
is deleted, so a rerun on the same input only adds an equal version. One
writer per table is assumed. Tables that take small updates by key are in
:mod:`venuepulse.sources.keyed`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venuepulse.functions.time import utc_text


def no_table_yet(exc: AnalysisException) -> bool:
    """Whether a read failed only because nothing has been written to the path."""
    return exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")



def latest_version(spark: SparkSession, target: str, fmt: str = "parquet") -> int | None:
    """Highest committed version number under ``target``; None when there is none."""
    try:
        log = spark.read.schema("version int").parquet(f"{target}/_commits")
        return log.agg(F.max("version")).collect()[0][0]
    except AnalysisException as exc:
        if not no_table_yet(exc):
            raise
        return None


def read_latest(spark: SparkSession, target: str, fmt: str = "parquet", schema=None) -> DataFrame | None:
    """The newest committed version of a versioned table, or None."""
    version = latest_version(spark, target, fmt)
    if version is None:
        return None
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(f"{target}/version={version}")


def is_existing_path(exc: AnalysisException) -> bool:
    return "PATH_ALREADY_EXISTS" in str(exc) or "already exists" in str(exc)


def write_version(df: DataFrame, target: str, fmt: str = "parquet",
                  sort_keys: Sequence[str] | None = None, **options: str) -> str:
    """Write ``df`` as the next version of ``target``, commit it and return its folder.

    With ``sort_keys`` the rows are range-partitioned on the first key and
    sorted within files, so min/max statistics let a lookup of one key skip
    most files and row groups.
    """
    spark = df.sparkSession
    version = (latest_version(spark, target, fmt) or 0) + 1
    if sort_keys:
        df = df.repartitionByRange(F.col(sort_keys[0])).sortWithinPartitions(*sort_keys)
    while True:
        path = f"{target}/version={version}"
        try:
            df.write.format(fmt).options(**options).mode("errorifexists").save(path)
            break
        except AnalysisException as exc:
            if not is_existing_path(exc):
                raise
            version += 1  # left behind by a write that did not commit
    spark.createDataFrame([(version,)], "version int").write.mode("append").parquet(f"{target}/_commits")
    return path


def write_together(tables: dict[str, DataFrame], target: str) -> str:
    """Write several tables as the next version of ``target`` and commit them at once.

    Readers see all tables of one version or of another, never a mixture.
    """
    spark = next(iter(tables.values())).sparkSession
    version = (latest_version(spark, target) or 0) + 1
    for place, (name, table) in enumerate(tables.items()):
        while True:
            try:
                table.write.mode("errorifexists").parquet(f"{target}/version={version}/{name}")
                break
            except AnalysisException as exc:
                if place or not is_existing_path(exc):
                    raise
                version += 1  # left behind by a run that did not commit; its first table came first
    spark.createDataFrame([(version,)], "version int").coalesce(1).write.mode("append").parquet(f"{target}/_commits")
    return f"{target}/version={version}"


def append_new(rows: DataFrame, fmt: str, **options: str) -> None:
    """Append the rows that a store of any data source format does not hold yet, so that a rerun appends nothing."""
    try:
        held = rows.sparkSession.read.schema(rows.schema).format(fmt).options(**options).load()
        rows = rows.exceptAll(held.select(rows.columns))
    except AnalysisException as exc:
        if not no_table_yet(exc):
            raise
    rows.write.format(fmt).options(**options).mode("append").save()


def write_batch_partition(batch: DataFrame, target: str, batch_id: int) -> None:
    """Store one micro-batch's rows under ``batch_id=<id>``.

    Dynamic partition overwrite replaces only that batch's own partition, so a
    batch replayed after a failure overwrites its earlier rows and never adds
    to them. An empty batch writes no partition.
    """
    (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(target))


def read_batch_partitions(spark: SparkSession, target: str, schema=None) -> DataFrame | None:
    """All stored micro-batch rows with their ``batch_id``; None before the first batch."""
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(target)
    except AnalysisException as exc:
        if not no_table_yet(exc):
            raise
        return None


def checkin_payload(checkins: DataFrame, send_time: bool = False) -> DataFrame:
    """One pipe-separated text line per check-in: the six fields, nulls empty.

    Ids are plain decimals and coordinates use the shortest text that reads
    back as the same double; NaN and infinite ones are empty too. With ``send_time`` the UTC time of sending is
    appended as a seventh field.
    """
    def text(c: str) -> Column:
        return F.coalesce(F.col(c).cast("string"), F.lit(""))

    def number(c: str) -> Column:
        return F.when(F.abs(c) < float("inf"), F.col(c).cast("string")).otherwise("")  # NaN is greater than any number

    parts = [text("checkin_id"), text("user_id"), text("venue_id"), number("latitude"),
             number("longitude"), F.coalesce(utc_text(F.col("created_at")), F.lit(""))]
    if send_time:
        parts.append(utc_text(F.current_timestamp()))
    return checkins.select(F.concat_ws("|", *parts).alias("payload"))


def publish_checkins(checkins: DataFrame, target: str, fmt: str = "text",
                     send_time: bool = False, **options: str) -> None:
    """Replay check-ins as unkeyed messages, unpaced, one per row.

    ``fmt="kafka"`` publishes to a topic (pass ``topic`` and the broker
    options); the default writes a text folder offline. Each run publishes
    every row once.
    """
    payload = checkin_payload(checkins, send_time)
    if fmt == "kafka":
        payload.select(F.col("payload").alias("value")).write.format("kafka").options(**options).save()
    else:
        payload.write.format(fmt).options(**options).mode("errorifexists").save(target)


def export_csv(df: DataFrame, target: str) -> str:
    """Headerless comma text as the next version of ``target``; nulls are empty."""
    return write_version(df, target, fmt="csv", header="false", nullValue="", emptyValue="")
