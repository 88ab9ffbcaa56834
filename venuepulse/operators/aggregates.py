"""General keyed aggregates: one carried value and totals or means per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reduce_by_key(df: DataFrame, key: str, carry: str, total: str) -> DataFrame:
    """Per ``key``: the smallest ``carry`` (so the pick is repeatable) and the sum of ``total``."""
    return df.groupBy(key).agg(F.min(carry).alias(carry), F.sum(total).alias(total))


def keyed_means(df: DataFrame, key: str, carry: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Per ``key``: the smallest value of each carried column, and sum, count and mean of each measure."""
    aggs = [F.min(c).alias(c) for c in carry]
    for m in measures:
        aggs += [F.sum(m).alias(f"{m}_sum"), F.count(m).alias(f"{m}_count"), F.avg(m).alias(f"{m}_mean")]
    return df.groupBy(key).agg(*aggs)
