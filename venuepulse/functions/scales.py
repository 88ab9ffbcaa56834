"""Crowd tiers and 0-to-1 scaling of totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive lower bounds of crowd tiers 1 to 5; below the first bound is tier 0.
CROWD_TIER_BOUNDS = (10, 100, 200, 400, 800)


def crowd_tier(total: Column, bounds: Sequence[int] = CROWD_TIER_BOUNDS) -> Column:
    """Tier 0 to len(bounds): the number of bounds at or below ``total``; null stays null."""
    tier = F.lit(len(bounds))
    for i, bound in reversed(list(enumerate(bounds))):
        tier = F.when(total < bound, F.lit(i)).otherwise(tier)
    return F.when(total.isNotNull(), tier).cast("int")


def intensity(value: Column, low: Column, high: Column) -> Column:
    """(value - low) / (high - low); null when high equals low or an input is null."""
    return F.when(high != low, (value - low) / (high - low)).cast("double")
