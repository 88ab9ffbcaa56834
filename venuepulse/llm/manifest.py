"""A Merkle manifest of a dataset, with a proof for every row.

Every row has a digest (its leaf). The leaves of one group, say of one source, form a tree: while
several nodes remain, each run of three becomes one node. The groups' roots form one more tree,
whose root stands for the whole dataset. A proof lists a leaf's neighbours on the way up; whoever
holds the root can check a row with its proof alone.

Proofs are made as octopus multiproofs. Leaves lie in blocks of 3^8 neighbours. A block works out
which nodes its leaves need in all and cannot derive themselves, fetches these once, derives the
interior nodes that its leaves share, and only then writes out the single proofs.

Defined results: a null column differs from any text. Null groups and null order values come first; leaves that share an
order value are ordered by digest, so repeated rows are neighbours. An empty table has no rows and no root.
"""

from __future__ import annotations

from functools import partial, reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuepulse.sources.scratch import stored

RUN = 3
BLOCK_LEVELS = 8  # a block holds 3^8 = 6561 leaves
PROOF = "array<struct<before: string, after: string>>"


def row_digest(*columns: Column) -> Column:
    """Hexadecimal SHA-256 of some columns; every value is written with its length, so no two rows read alike."""
    text = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in text]).cast("binary"), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]).cast("binary"), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of a proof's nodes, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "").cast("binary"), 256)


def _climb(digests: list[str]) -> tuple[list[str], list[str], list[str]]:
    """What stands before and after each node in its run, and the nodes of the next level."""
    before, after, parents = [], [], []
    for start in range(0, len(digests), RUN):
        run = digests[start:start + RUN]
        for place in range(len(run)):
            before.append("".join(run[:place]))
            after.append("".join(run[place + 1:]))
        parents.append(sha256("".join(run).encode()).hexdigest())
    return before, after, parents


def _top(block: pa.Table, levels: int) -> pa.Table:
    """The node above all leaves of a block."""
    block = block.sort_by("position")
    digests, width = block["leaf"].to_pylist(), block["width"][0].as_py()
    level = 0
    while level < levels and width > 1:
        digests, width, level = _climb(digests)[2], -(-width // RUN), level + 1
    return pa.table({"tree": block["tree"][:1], "position": block["block"][:1], "width": pa.array([width], pa.int64()),
                     "digest": pa.array(digests)})


def _expand(leaves: pa.Table, blocks: pa.Table, levels: int, columns: list[str]) -> pa.Table:
    """One proof per leaf, from the block's own leaves and the nodes fetched for all of them."""
    leaves, count, steps = leaves.sort_by("position"), leaves.num_rows, []
    block = blocks.to_pylist()[0] if count else {"subroot": None, "root": None}
    if count:
        digests, width, group = leaves["leaf"].to_pylist(), leaves["width"][0].as_py(), np.arange(count)
        while len(steps) < levels and width > 1:
            before, after, digests = _climb(digests)
            steps.append((np.array(before, object)[group], np.array(after, object)[group]))
            width, group = -(-width // RUN), group // RUN
        shared, own = [], block["block"]
        while width > 1:  # above the block all its leaves have the same neighbours
            near = sorted((n["position"], n["digest"]) for n in block["fetched"] if n["level"] == len(shared))
            shared.append(("".join(d for p, d in near if p < own), "".join(d for p, d in near if p > own)))
            width, own = -(-width // RUN), own // RUN
        shared += [(step["before"], step["after"]) for step in block["above"]]
        steps += [tuple(np.full(count, side, object) for side in step) for step in shared]
    sides = [np.stack(side, axis=1).ravel() for side in zip(*steps)] or [[], []]
    proof = pa.ListArray.from_arrays(
        pa.array(np.arange(count + 1) * len(steps), pa.int32()),
        pa.StructArray.from_arrays([pa.array(side, pa.string()) for side in sides], ["before", "after"]))
    roots = [pa.array([block[name]] * count, pa.string()) for name in ("subroot", "root")]
    return pa.table([*(leaves[c] for c in columns), *roots, proof], names=[*columns, "subroot", "root", "proof"])


def _numbered(leaves: DataFrame) -> DataFrame:
    """``leaves`` with their position in their tree and its width, without gathering a tree in one task."""
    placed = stored(
        leaves.repartitionByRange("tree", "order", "leaf").sortWithinPartitions("tree", "order", "leaf")
        .withColumn("part", F.spark_partition_id()).withColumn("line", F.monotonically_increasing_id()), "sorted-leaves")
    parts = placed.groupBy("tree", "part").agg(F.min("line").alias("first"), F.count(F.lit(1)).alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("width"))
    return placed.join(parts, ["tree", "part"]).withColumn("position", F.col("line") + F.col("shift")).drop("part", "line", "shift")


def _build(leaves: DataFrame, levels: int) -> tuple[DataFrame, list[DataFrame]]:
    """The leaves in their blocks, and the nodes above the blocks, one table per level.

    ``leaves`` has tree, order and leaf. A tree ends at the level where its width is one.
    """
    dealt = stored(_numbered(leaves).withColumn("block", F.floor(F.col("position") / RUN**levels)), "leaves")
    tops = dealt.select("tree", "block", "position", "width", "leaf").groupBy("tree", "block").applyInArrow(
        lambda block: _top(block, levels), "tree string, position long, width long, digest string")
    heights = [stored(tops, "nodes")]
    while True:
        run = F.array_sort(F.collect_list(F.struct("position", "digest")))
        parents = heights[-1].where("width > 1").groupBy("tree", F.floor(F.col("position") / RUN).alias("position")).agg(
            F.ceil(F.max("width") / RUN).alias("width"), F.sha2(F.array_join(run["digest"], "").cast("binary"), 256).alias("digest"))
        parents = stored(parents, "nodes")
        if parents.isEmpty():
            return dealt, heights
        heights.append(parents)


def _fetched(heights: list[DataFrame]) -> DataFrame:
    """Per block: the nodes above it that its leaves need and cannot derive, as (level, position, digest)."""
    nodes = reduce(DataFrame.unionByName, [h.withColumn("level", F.lit(level)) for level, h in enumerate(heights)])
    above = F.explode(F.array(*[
        F.struct(F.lit(level).alias("level"), F.floor(F.col("position") / RUN**level).alias("own"),
                 F.ceil(F.col("width") / RUN**level).alias("across")) for level in range(len(heights))])).alias("at")
    run = F.transform(F.sequence(F.lit(0), F.lit(RUN - 1)), lambda place: F.col("at.own") - F.pmod("at.own", F.lit(RUN)) + place)
    missing = F.explode(F.filter(run, lambda p: (p != F.col("at.own")) & (p < F.col("at.across"))))
    wanted = heights[0].select("tree", F.col("position").alias("block"), "width", "position", above).select(
        "tree", "block", F.col("at.level").alias("level"), missing.alias("position"))
    return wanted.join(nodes, ["tree", "level", "position"]).groupBy("tree", "block").agg(
        F.collect_list(F.struct("level", "position", "digest")).alias("fetched"))


def _prove(dealt: DataFrame, heights: list[DataFrame], roots: DataFrame, levels: int) -> DataFrame:
    """All leaves with subroot, root and proof; ``roots`` has tree, subroot, root and the steps ``above`` the subroot."""
    columns = [c for c in dealt.columns if c not in ("tree", "order", "position", "width", "block")]
    blocks = heights[0].select("tree", F.col("position").alias("block")).join(_fetched(heights), ["tree", "block"], "left").join(roots, "tree")
    kinds = ", ".join(f"`{c}` {dealt.schema[c].dataType.simpleString()}" for c in columns)
    return dealt.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(
        partial(_expand, levels=levels, columns=columns), f"{kinds}, subroot string, root string, proof {PROOF}")


def _roots(heights: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [h.where("width = 1").select("tree", "digest") for h in heights])


def prove_rows(rows: DataFrame, leaf: str = "leaf", group: str = "source", order: str = "doc_id", levels: int = BLOCK_LEVELS) -> DataFrame:
    """``rows`` with the root of their group's tree (subroot), the dataset's root, and a proof from leaf to root.

    ``leaf`` names the column of row digests. Groups are ordered by their text; every row of a group is ordered by ``order``.
    ``rows`` must not have columns named subroot, root or proof. Blocks have 3^``levels`` leaves.
    """
    names = {f"column_{i}": c for i, c in enumerate(rows.columns)}
    plain = rows.toDF(*names)
    at = {c: name for name, c in names.items()}
    tree = F.coalesce(F.concat(F.lit("="), F.col(at[group]).cast("string")), F.lit("-"))  # null first, then by text
    dealt, heights = _build(plain.select("*", tree.alias("tree"), F.col(at[order]).alias("order"), F.col(at[leaf]).alias("leaf")), levels)

    subroots = stored(_roots(heights), "roots").select(
        F.lit("").alias("tree"), F.col("tree").alias("order"), F.col("digest").alias("leaf"), F.col("tree").alias("member"))
    top, top_heights = _build(subroots, levels)
    root = _roots(top_heights).select("tree", F.col("digest").alias("subroot"), F.col("digest").alias("root"), F.array().cast(PROOF).alias("above"))
    above = stored(_prove(top, top_heights, root, levels).select(
        F.col("member").alias("tree"), F.col("leaf").alias("subroot"), "root", F.col("proof").alias("above")), "root-proofs")
    return _prove(dealt, heights, above, levels).select(
        *[F.col(name).alias(c) for name, c in names.items()], "subroot", "root", "proof")
