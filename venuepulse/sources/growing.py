"""Tables that only grow: every write adds the rows whose keys are new.

Each write that finds new rows adds a version folder beside the earlier ones, as
:func:`venuepulse.sources.sinks.write_version` does, but here all committed versions together are
the table. Rows that were stored before are never rewritten, a write that dies is never read, and
writing the same rows again adds nothing. One writer per table is assumed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from venuepulse.sources.scratch import stored
from venuepulse.sources.sinks import no_table_yet, write_version


def read_grown(spark: SparkSession, target: str, schema) -> DataFrame | None:
    """All rows added so far; None before the first write."""
    try:
        log = spark.read.schema("version int").parquet(f"{target}/_commits")
    except AnalysisException as exc:
        if not no_table_yet(exc):
            raise
        return None
    versions = sorted(row["version"] for row in log.collect())  # one per write
    return spark.read.schema(schema).parquet(*[f"{target}/version={version}" for version in versions])


def add_unseen(rows: DataFrame, target: str, keys: Sequence[str], sort_by: str) -> None:
    """Add the rows whose ``keys`` the table does not hold yet; ``rows`` must hold each key once.

    Files are ranges of ``sort_by``, so that a filter on it skips most of them. Of the stored rows only
    the keys are read, and only those that arrived again take part in the second join.
    """
    held = read_grown(rows.sparkSession, target, rows.schema)
    if held is not None:
        rows = stored(rows, "arrived-rows")
        known = held.select(*keys).join(rows.select(*keys), list(keys), "left_semi")
        rows = stored(rows.join(known, list(keys), "left_anti"), "unseen-rows")
        if rows.isEmpty():
            return
    write_version(rows, target, sort_keys=[sort_by])
