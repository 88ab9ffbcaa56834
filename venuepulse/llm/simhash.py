"""Near duplicates by SimHash fingerprints, found with BK-trees.

A fingerprint has 64 bits; a bit is set if it is set in over half the XXH64 hashes of the text's
three-word shingles, repeats included. Texts whose fingerprints differ in at most ``radius`` bits link.

1. Equal fingerprints count as one from then on.
2. The bits are cut into blocks. If at most ``radius`` bits differ, all blocks but ``radius`` are
   equal, so fingerprints that agree on such a choice of blocks form a shard. More fingerprints
   get more blocks, which keeps the usual shard small at any size.
3. Every shard is a BK-tree: a child hangs below its parent under their Hamming distance. A search
   follows only edges whose distance is within the radius of its own distance to the parent. A shard
   that is too large for one task becomes several trees, and each is sent to all slices of the shard.
4. A task reports one link per fingerprint to the first member of its group, never all pairs; the
   groups of all shards are then connected.

Defined results: a text without words, null included, has fingerprint zero and links like any other.
A text of fewer than three words is one shingle. Repeated rows link with each other. A null id never
names a component that has other ids. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from venuepulse.operators.components import connected_components
from venuepulse.sources.scratch import stored

BITS = 64
WORDS = 3
SEED = 42
RADIUS = 3
USUAL_SHARD = 128  # fingerprints that a shard holds on average, at most
TREE_SIZE = 16_384  # fingerprints in one tree, about
AT_ONCE = 1 << 16  # shingles whose bits are counted at once
STEPS_AT_ONCE = 1 << 21  # bound on the tree nodes that one group of searches can visit


def fingerprint(text: str | None) -> int:
    """The SimHash of a text as an unsigned number; ASCII letters count in lower case."""
    words = (text or "").encode().lower().split()  # of bytes: ASCII letters and ASCII white space only
    last = max(len(words) - WORDS, 0) + 1 if words else 0
    ones = np.zeros(BITS, np.int64)
    for start in range(0, last, AT_ONCE):
        hashes = [xxh64_intdigest(b" ".join(words[i:i + WORDS]), SEED) for i in range(start, min(start + AT_ONCE, last))]
        octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > last, bitorder="little").tobytes(), "little")


def _describe(batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        found = np.array([fingerprint(text.as_py()) for text in batch.column(1)], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["id", "print"])


def shard_masks(count: int, radius: int) -> list[int]:
    """Masks of the bits on which a shard agrees: all choices that leave ``radius`` blocks out."""
    blocks = radius + 1
    while blocks < BITS and count > USUAL_SHARD << (BITS * (blocks - radius) // blocks):
        blocks += 1
    cuts = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    return [sum(kept) for kept in combinations(masks, blocks - radius)]


def link_shards(prints: np.ndarray, shard: np.ndarray, planted: np.ndarray, asks: np.ndarray, radius: int) -> np.ndarray:
    """For each row the first row of its group; groups are linked by distances within the radius.

    ``planted`` rows grow the BK-tree of their shard, rows that ``asks`` search it.
    """
    rest = np.flatnonzero(planted)
    hangs, edges = shard[rest], []
    trees = roots = None
    while len(rest):  # one level of all trees at a time; rows with the same parent and distance hang below the first of them
        order = np.argsort(hangs, kind="stable")
        rest, hangs = rest[order], hangs[order]
        first = np.append(True, hangs[1:] != hangs[:-1])
        if trees is None:
            trees, roots = hangs[first], rest[first]
        else:
            edges.append((hangs[first], rest[first]))
        parent = rest[first][np.cumsum(first) - 1]
        hangs = (parent * (BITS + 1) + np.bitwise_count(prints[rest] ^ prints[parent]))[~first]
        rest = rest[~first]
    group = np.arange(len(prints))
    asking = np.flatnonzero(asks)
    if trees is None or not len(asking):
        return group
    slots, child = (np.concatenate(part) for part in zip(*edges)) if edges else np.empty((2, 0), np.int64)
    order = np.argsort(slots)
    slots, child = slots[order], child[order]
    at = np.minimum(np.searchsorted(trees, shard[asking]), len(trees) - 1)
    asking, at = asking[trees[at] == shard[asking]], at[trees[at] == shard[asking]]
    size = np.bincount(np.searchsorted(trees, shard[planted]), minlength=len(trees))[at]
    for some in np.split(np.arange(len(asking)), np.flatnonzero(np.diff(np.cumsum(size) // STEPS_AT_ONCE)) + 1):
        row, node = asking[some], roots[at[some]]
        left, right = [], []
        while len(row):
            away = np.bitwise_count(prints[row] ^ prints[node]).astype(np.int64)
            near = away <= radius
            left.append(row[near])
            right.append(node[near])
            low = np.searchsorted(slots, node * (BITS + 1) + np.maximum(away - radius, 0))
            count = np.searchsorted(slots, node * (BITS + 1) + np.minimum(away + radius, BITS), "right") - low
            row = np.repeat(row, count)
            node = child[np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)]
        a, b = np.concatenate(left), np.concatenate(right)
        while (apart := group[a] != group[b]).any():
            a, b = a[apart], b[apart]
            least = np.minimum(group[a], group[b])
            np.minimum.at(group, group[a], least)
            np.minimum.at(group, group[b], least)
            while (group != group[group]).any():
                group = group[group]
    return group


def _whole_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by shard, cut between shards."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        shard = batch.column(0).to_numpy()
        cut = np.searchsorted(shard, shard[-1]) if len(shard) else 0
        if len(shard) and waiting and (cut or waiting[-1].column(0)[-1].as_py() != shard[-1]):
            yield pa.Table.from_batches([*waiting, batch.slice(0, cut)])
            waiting = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        if len(shard):
            waiting.append(batch.slice(cut))
    if waiting:
        yield pa.Table.from_batches(waiting)


def _link(batches: Iterator[pa.RecordBatch], radius: int):
    for table in _whole_shards(batches):
        shard, prints, planted, asks = (column.to_numpy() for column in table.columns)
        group = link_shards(prints.view(np.uint64), shard, planted, asks, radius)
        linked = np.flatnonzero(prints != prints[group])
        yield pa.RecordBatch.from_arrays([pa.array(prints[linked]), pa.array(prints[group[linked]])], names=["a", "b"])


def _shards(prints: DataFrame, radius: int, tree_size: int) -> DataFrame:
    """Every fingerprint once for each tree that it is part of or has to search."""
    masks = [int(np.uint64(m).view(np.int64)) for m in shard_masks(prints.count(), radius)]
    keys = F.explode(F.array(*[F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)]))
    rows = prints.select("print", keys.alias("shard"))
    large = stored(rows.groupBy("shard").count().where(F.col("count") > tree_size).select(
        "shard", F.ceil(F.col("count") / tree_size).alias("trees")), "large-shards")
    own = F.pmod(F.xxhash64("print"), F.col("trees"))
    pair = F.explode(F.transform(F.sequence(F.lit(0).cast("long"), F.col("trees") - 1), lambda other: F.struct(
        F.xxhash64("shard", F.least(own, other), F.greatest(own, other)).alias("shard"),
        (own <= other).alias("planted"), (own >= other).alias("asks"))))
    divided = rows.join(large, "shard").select("print", pair.alias("to")).select("to.shard", "print", "to.planted", "to.asks")
    whole = rows.join(large, "shard", "left_anti").select("shard", "print", F.lit(True).alias("planted"), F.lit(True).alias("asks"))
    return whole.unionByName(divided)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    radius: int = RADIUS, tree_size: int = TREE_SIZE) -> DataFrame:
    """Per row: ``id_col``, fingerprint (16 hexadecimal digits) and component_id (smallest id reachable by links)."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    described = stored(source.mapInArrow(_describe, f"id {kind}, print long"), "fingerprints")
    prints = stored(described.groupBy("print").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    shards = _shards(prints.select("print"), radius, tree_size)
    links = shards.repartition("shard").sortWithinPartitions("shard").mapInArrow(partial(_link, radius=radius), "a long, b long")
    linked = stored(connected_components(links).join(prints, F.col("node") == F.col("print")).select(
        "print", "root", "first_id"), "linked-fingerprints")
    names = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = linked.join(names, "root").select("print", "component_id").unionByName(
        prints.join(linked, "print", "left_anti").withColumnRenamed("first_id", "component_id"))
    return described.join(named, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
