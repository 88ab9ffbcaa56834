"""Approximate nearest neighbours by counting collisions in sorted projections.

Vectors are dealt into blocks of bounded size, and the queries are compared with every
block. A block projects its vectors on random lines and sorts each line. A query's window
on every line is centred on its own projection and widens step by step; a vector that lies
in the windows of enough lines is verified with the exact inner product. Windows widen
until ``checked`` of the block are verified, so denser regions need narrower windows.

Largest inner product becomes smallest distance by one more coordinate that brings all
vectors of a block to equal length.

Defined results: vectors that are null, empty, all zero, or hold a null or non-finite
component take no part. Ties go to the smaller id. Rows that repeat an id are separate
candidates, but never neighbours of their own id. Equal query rows are searched once; query
rows that share an id but not a vector each get all their neighbours. Without queries or candidates there are
no rows. Vectors must have one length.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 8192  # on average; places on a line must fit 16 bits
QUERIES_AT_ONCE = 2048
LINES = 64
THRESHOLD = 0.6  # share of the lines on which a verified vector collides
STEP = 1.15  # how much each rehashing widens the windows
LEAST_CHECKED = 16  # verified vectors per wanted neighbour, at least
TRIED_FIRST = 16


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = np.asarray(pa.concat_arrays([c.flatten() for c in column.chunks]).to_numpy(zero_copy_only=False), np.float64)
    return flat.reshape(len(column), -1)


def _candidates(ranks: np.ndarray, at: np.ndarray, reach: int, wanted: int) -> tuple[np.ndarray, int]:
    """Rows that collide with one query on enough lines, and the reach at which ``wanted`` of them do.

    ``ranks`` holds each row's place on each sorted line, ``at`` the query's.
    """
    rows = ranks.shape[1]
    need = int(np.ceil(THRESHOLD * len(ranks)))
    while 2 * reach < rows:
        # A window of `reach` vectors on either side, moved inwards at the ends of a line. Unsigned
        # subtraction makes places before the window large, so one comparison tests both its ends.
        low = np.clip(at - reach, 0, rows - 2 * reach).astype(np.uint16)
        inside = (ranks - low[:, None]) < np.uint16(2 * reach)
        found = np.flatnonzero(np.add.reduce(inside.view(np.uint8), axis=0, dtype=np.uint8) >= need)
        if len(found) >= wanted:
            return found, reach
        reach = int(reach * STEP) + 1
    return np.arange(rows), reach


def _search_group(vectors: pa.Table, queries: pa.Table, k: int, checked: float) -> pa.Table:
    """The ``k`` best rows of one block for each query."""
    out: dict[str, list] = {"query_id": [], "query_key": [], "vec_id": [], "score": []}
    if vectors.num_rows and queries.num_rows:
        vectors, queries = vectors.sort_by("id"), queries.sort_by([("id", "ascending"), ("key", "ascending")])  # the same result in any arrival order
        ids, x = vectors["id"].to_numpy(), _matrix(vectors["vector"])
        query_ids, query_keys, q = queries["id"].to_numpy(), queries["key"].to_numpy(), _matrix(queries["vector"])
        norms = np.einsum("ij,ij->i", x, x)
        level = np.concatenate([x, np.sqrt(np.maximum(norms.max() - norms, 0))[:, None]], axis=1)
        axes = np.random.default_rng(0).normal(size=(LINES, level.shape[1]))
        projected = axes @ level.T
        order = np.argsort(projected, axis=1)
        lines = np.take_along_axis(projected, order, axis=1)
        ranks = np.empty(order.shape, np.uint16)
        np.put_along_axis(ranks, order, np.arange(len(ids), dtype=np.uint16)[None, :], axis=1)
        scaled = q * np.sqrt(norms.max() / np.einsum("ij,ij->i", q, q))[:, None]
        centers = scaled @ axes[:, :-1].T
        places = np.stack([np.searchsorted(line, c) for line, c in zip(lines, centers.T)], axis=1)
        wanted = min(len(ids), max(LEAST_CHECKED * k, int(checked * len(ids))))
        # The first queries show how wide windows get here; the others start a little below that.
        reached = [_candidates(ranks, at, max(8, wanted // 2), wanted)[1] for at in places[:TRIED_FIRST]]
        start = max(8, int(np.median(reached) / STEP))
        for query_id, query_key, vector, at in zip(query_ids, query_keys, q, places):
            near, _ = _candidates(ranks, at, start, wanted)
            near = near[ids[near] != query_id]
            score = np.einsum("ij,j->i", x[near], vector)
            best = np.lexsort((ids[near], -score))[:k]
            out["query_id"].append(np.full(len(best), query_id))
            out["query_key"].append(np.full(len(best), query_key))
            out["vec_id"].append(ids[near][best])
            out["score"].append(score[best])
    columns = [np.concatenate(c) if c else np.array([]) for c in out.values()]
    return pa.table([*(pa.array(c.astype(np.int64)) for c in columns[:3]), pa.array(columns[3].astype(float))], names=list(out))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, checked: float = 0.2,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Per query: its ``k`` nearest rows of ``vectors`` found, as query_id, rank, vec_id and score.

    ``checked`` is the share of every block that is verified exactly; recall rises with it.
    Ids are whole numbers.
    """
    def usable(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        return rows.where(F.col("id").isNotNull() & _usable(F.col("vector")))

    base = usable(vectors)
    asked = usable(queries).withColumn("key", F.xxhash64("vector")).dropDuplicates(["id", "key"])
    blocks = vectors.count() // BLOCK_ROWS + 1
    groups = queries.count() // QUERIES_AT_ONCE + 1
    dealt = base.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    sent = asked.withColumn("part", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(groups)).cast("int")).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    found = dealt.groupBy("block", "part").cogroup(sent.groupBy("block", "part")).applyInArrow(
        partial(_search_group, k=k, checked=checked), "query_id long, query_key long, vec_id long, score double")
    best = Window.partitionBy("query_id", "query_key").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
