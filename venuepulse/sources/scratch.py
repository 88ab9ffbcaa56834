"""Tables written on the way, below the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from venuepulse.session import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared folder and return the table read back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation, and
    values that depend on partitioning stay what they were.
    """
    path = f"{new_work_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
