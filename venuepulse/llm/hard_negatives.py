"""Hard negatives for contrastive training: other labels' vectors that score almost like a true match.

A score is the exact inner product of whole-number vectors. Kronecker packing computes several at
once: components of candidates are biased to be non-negative and laid into separate fields of one
wide number, which is multiplied once per component of the anchor; the fields of the sum are the
candidates' products. As long as the packed sums fit the 53 bits of a double, a plain matrix
product is exact; wider numbers are Python integers.

Candidates are dealt into blocks, and every group of anchors meets every block twice: first for the
best rows of the anchor's own label, then for the rows of other labels that score in their range.

Defined results: rows with a null id or label, or a vector that is null or holds a null or non-finite
component after scaling, take no part. Missing components of shorter vectors count as zero. Rows that repeat an id are separate
candidates but never match their own id; of anchors that repeat an id the smallest (label, vector)
is used. Ties go to the smaller id. Scores beyond 64 bits are held at that limit. Labels can be of any sortable type.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuepulse.sources.scratch import stored

SCALE = 256  # steps per unit of a component
BLOCK_ROWS = 8192
ANCHORS_AT_ONCE = 2048
PRODUCTS_AT_ONCE = 256  # anchors whose products with a block are in memory together
EXACT_BITS = 53  # whole numbers that a double holds exactly
LIMIT = 2**63 - 1


def _widest(x: np.ndarray) -> int:
    return int(x.max(initial=0))


def packed_products(rows: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors, one row per candidate and one column per anchor."""
    count, length = rows.shape
    if not rows.size or not anchors.size:
        return np.zeros((count, len(anchors)), np.int64)
    low, base = int(rows.min()), int(anchors.min())
    rows, anchors = rows - low, anchors - base
    width = max(1, (length * _widest(rows) * _widest(anchors)).bit_length())
    exact = width <= EXACT_BITS
    fields = EXACT_BITS // width if exact else 4
    kind = np.float64 if exact else object
    packed = np.zeros((-(-count // fields), length), kind)
    for field in range(fields):
        part = rows[field::fields]
        packed[:len(part)] += part.astype(kind) * (1 << width * field)
    sums = packed @ anchors.astype(kind).T
    sums = sums.astype(np.int64) if exact else sums
    products = np.empty((len(packed) * fields, len(anchors)), sums.dtype)
    for field in range(fields):
        products[field::fields] = (sums >> width * field) & ((1 << width) - 1)
    # (x - low)(y - base) summed is xy - base x - low y + low base.
    products = products[:count] + base * rows.sum(axis=1)[:, None] + low * anchors.sum(axis=1)[None, :] + length * low * base
    return products if exact else np.clip(products, -LIMIT, LIMIT).astype(np.int64)


def _whole(column: pa.ChunkedArray, length: int) -> np.ndarray:
    """Vectors as a matrix of whole numbers, in 64 bits if they fit."""
    vectors = [np.asarray(v.values) for v in column]
    matrix = np.zeros((len(vectors), length))
    for row, vector in zip(matrix, vectors):
        row[:len(vector)] = np.floor(vector)
    small = np.abs(matrix).max(initial=0) < 2**24
    return matrix.astype(np.int64) if small else np.frompyfunc(int, 1, 1)(matrix)


def _search(rows: pa.Table, anchors: pa.Table, k: int, same: bool) -> pa.Table:
    """The ``k`` best rows of a block for every score range of every anchor, among its own or the other labels."""
    out: list[tuple[int, int, int, int]] = []
    if rows.num_rows and anchors.num_rows:
        rows = rows.sort_by("id")  # a stable sort by score then leaves ties in order of id
        length = max(len(v) for table in (rows, anchors) for v in table["vector"])
        ids, labels = rows["id"].to_numpy(), np.array(rows["label"].to_pylist())
        asked = np.array(anchors["label"].to_pylist())
        x, y = _whole(rows["vector"], length), _whole(anchors["vector"], length)
        for label in np.unique(asked):
            taken = np.flatnonzero((labels == label) == same)
            group = np.flatnonzero(asked == label)
            for start in range(0, len(group), PRODUCTS_AT_ONCE):
                some = group[start:start + PRODUCTS_AT_ONCE]
                for anchor, scores in zip(some, packed_products(x[taken], y[some]).T):
                    anchor_id, lows, highs = (anchors[name][int(anchor)].as_py() for name in ("id", "low", "high"))
                    near = np.flatnonzero((scores >= min(lows)) & (scores <= max(highs)) & (ids[taken] != anchor_id))
                    near = near[np.argsort(-scores[near], kind="stable")]
                    best = -scores[near]
                    for place, (low, high) in enumerate(zip(lows, highs)):
                        first = np.searchsorted(best, -high)
                        last = min(first + k, np.searchsorted(best, -low, "right"))
                        out += [(anchor_id, place, int(ids[taken[i]]), int(scores[i])) for i in near[first:last]]
    columns = zip(*out) if out else [[]] * 4
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=["anchor_id", "place", "found_id", "score"])


def _best(rows: DataFrame, anchors: DataFrame, k: int, same: bool) -> DataFrame:
    """(anchor_id, place, found_id, score, rank): the ``k`` best rows for each score range of each anchor."""
    blocks = rows.count() // BLOCK_ROWS + 1
    groups = anchors.count() // ANCHORS_AT_ONCE + 1

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).withColumn("group", every(groups))
    sent = anchors.withColumn("group", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(groups))).withColumn("block", every(blocks))
    found = dealt.groupBy("block", "group").cogroup(sent.groupBy("block", "group")).applyInArrow(
        partial(_search, k=k, same=same), "anchor_id long, place long, found_id long, score long")
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, least: tuple[int, int] = (4, 5),
                   id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Per anchor and positive: the best rows of other labels that score at most as high and at least ``least`` of it.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score. ``least`` is a
    fraction (numerator, denominator), compared in whole numbers.
    """
    def usable(df: DataFrame) -> DataFrame:
        scaled = F.transform(F.col(vector_col).cast("array<double>"), lambda x: x * SCALE)
        rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), scaled.alias("vector"))
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        return rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))

    rows = usable(vectors)
    asked = usable(anchors).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    anywhere = [F.array(F.lit(bound)).alias(name) for name, bound in (("low", -LIMIT), ("high", LIMIT))]
    matches = stored(_best(rows, asked.select("*", *anywhere), positives, same=True).select(
        F.col("anchor_id").alias("id"), (F.col("rank") - 1).cast("long").alias("place"),
        F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    part, whole = least
    score = F.col("positive_score")
    floor = -F.floor(-(score.cast("decimal(38,0)") * part) / whole)  # the smallest whole score that is not below the fraction
    ranges = matches.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("place", floor.cast("long").alias("low"), score.alias("high")))).alias("r"))
    found = _best(rows, asked.join(ranges.select("id", F.col("r.low").alias("low"), F.col("r.high").alias("high")), "id"), negatives, same=False)
    return found.withColumnRenamed("anchor_id", "id").join(matches, ["id", "place"]).select(
        F.col("id").alias("anchor_id"), "positive_id", "rank", F.col("found_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
