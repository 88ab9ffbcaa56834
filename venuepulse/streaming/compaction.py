"""Compaction of stream outputs stored per micro-batch.

Update logs (changed rows per batch) and per-batch counts grow with every
micro-batch, so a reader that scans them all gets slower over time.
Compaction folds every stored batch up to the newest one into a snapshot,
committed as a version of ``snapshot_dir`` together with the last batch id it
covers. Readers then combine the snapshot with only the newer batch
partitions, which Spark prunes by ``batch_id``. Nothing is deleted; old batch
partitions simply stop being read.

The streaming jobs fold their own stores as they run (:func:`store_batch`), into a hidden
folder inside the store; :func:`stored_batches` reads such a store. The other functions keep
the snapshot wherever the caller wants it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuepulse.sources.sinks import read_batch_partitions, read_latest, write_batch_partition, write_version

FOLD_EVERY = 720  # micro-batches: an hour of 5-second batches
FOLDED = "_folded"  # Spark's readers pass over folders whose name begins with an underscore


def latest_per_key(log: DataFrame, keys: Sequence[str], order: str = "batch_id") -> DataFrame:
    """From an update log, the newest row of each key (by ``order``)."""
    value_cols = [c for c in log.columns if c not in keys and c != order]
    newest = F.max_by(F.struct(*value_cols), order).alias("v")
    return log.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"v.{c}").alias(c) for c in value_cols])


def _last_batch(stored: DataFrame) -> int:
    return stored.agg(F.max("batch_id")).collect()[0][0]


def _snapshot(spark: SparkSession, snapshot_dir: str) -> tuple[DataFrame | None, int]:
    snap = read_latest(spark, snapshot_dir)
    if snap is None:
        return None, -1
    upto = snap.agg(F.max("batch_id")).collect()[0][0]
    return snap, upto


def _current(spark: SparkSession, log_dir: str, snapshot_dir: str | None,
             fold: Callable[[DataFrame], DataFrame]) -> DataFrame | None:
    stored = read_batch_partitions(spark, log_dir)
    snap, upto = (None, -1) if snapshot_dir is None else _snapshot(spark, snapshot_dir)
    if stored is None:
        return None if snap is None else snap.drop("batch_id")
    newer = stored.where(F.col("batch_id") > upto)
    rows = newer if snap is None else snap.unionByName(newer.select(*snap.columns))
    return fold(rows)


def read_update_log(spark: SparkSession, log_dir: str, keys: Sequence[str],
                    snapshot_dir: str | None = None) -> DataFrame | None:
    """Current rows of an update log: the newest row per key, from the snapshot and newer batches."""
    return _current(spark, log_dir, snapshot_dir, lambda rows: latest_per_key(rows, keys))


def read_batch_sums(spark: SparkSession, log_dir: str, keys: Sequence[str], measures: Sequence[str],
                    snapshot_dir: str | None = None) -> DataFrame | None:
    """Per-batch counts summed per key, from the snapshot and newer batches."""
    def fold(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(*[F.sum(m).cast("long").alias(m) for m in measures])

    return _current(spark, log_dir, snapshot_dir, fold)


def _compact(spark: SparkSession, log_dir: str, snapshot_dir: str,
             fold: Callable[[DataFrame], DataFrame]) -> int | None:
    stored = read_batch_partitions(spark, log_dir)
    if stored is None:
        return None
    last = _last_batch(stored)
    snap, upto = _snapshot(spark, snapshot_dir)
    if upto >= last:
        return upto
    span = stored.where((F.col("batch_id") > upto) & (F.col("batch_id") <= last))
    rows = span if snap is None else snap.unionByName(span.select(*snap.columns))
    write_version(fold(rows).withColumn("batch_id", F.lit(last).cast("long")), snapshot_dir)
    return last


def compact_update_log(spark: SparkSession, log_dir: str, keys: Sequence[str], snapshot_dir: str) -> int | None:
    """Fold an update log up to its newest batch into a snapshot; returns the batch id covered."""
    return _compact(spark, log_dir, snapshot_dir, lambda rows: latest_per_key(rows, keys))


def compact_batch_sums(spark: SparkSession, log_dir: str, keys: Sequence[str], measures: Sequence[str],
                       snapshot_dir: str) -> int | None:
    """Fold per-batch counts up to the newest batch into summed snapshot rows."""
    def fold(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(*[F.sum(m).cast("long").alias(m) for m in measures])

    return _compact(spark, log_dir, snapshot_dir, fold)


def store_batch(batch: DataFrame, target: str, batch_id: int, fold: Callable[[DataFrame], DataFrame],
                every: int = FOLD_EVERY) -> None:
    """Store a micro-batch; after each ``every`` batches, fold all stored ones with ``fold``.

    ``fold`` must give the same result on folded and newer rows together as on all single
    batches. A run that dies while folding leaves the earlier snapshot in force.
    """
    write_batch_partition(batch, target, batch_id)
    if (batch_id + 1) % every == 0:
        _compact(batch.sparkSession, target, f"{target}/{FOLDED}", fold)


def fold_old_batches(spark: SparkSession, target: str, fold: Callable[[DataFrame], DataFrame], keep: int = FOLD_EVERY) -> None:
    """Fold the stored batches older than the newest ``keep`` batch ids; for maintenance beside the running job.

    ``fold`` gets rows with their ``batch_id``, must keep the newest one per key and must give the same on folded
    and newer rows together as on all single batches. Readers (:func:`stored_batches`) switch in one step and then
    pass over the folded batches' files. These stay until the storage's retention deletes them.
    """
    stored = read_batch_partitions(spark, target)
    if stored is None:
        return
    snap, upto = _snapshot(spark, f"{target}/{FOLDED}")
    last = _last_batch(stored)
    if last is None:
        return
    old = stored.where((F.col("batch_id") > upto) & (F.col("batch_id") <= last - keep))
    if not old.isEmpty():
        write_version(fold(old if snap is None else snap.unionByName(old.select(*snap.columns))), f"{target}/{FOLDED}")


def stored_batches(spark: SparkSession, target: str) -> DataFrame | None:
    """The rows of a store with their ``batch_id``: folded ones, then those of newer batches; None before the first."""
    stored = read_batch_partitions(spark, target)
    snap, upto = _snapshot(spark, f"{target}/{FOLDED}")
    if stored is None or snap is None:
        return stored
    return snap.unionByName(stored.where(F.col("batch_id") > upto).select(*snap.columns))
