"""Packing of tokenized documents into training sequences of a fixed length.

Documents longer than a sequence are cut into full pieces and one remainder. The
histogram of piece lengths, never longer than a sequence, decides the packing: a
non-negative least-squares fit says how often to repeat each pattern of two to
four lengths that fills a sequence exactly, the fit is rounded down, and what is
left over is packed largest first, many equal sequences at a time. Only the
histogram and the plan pass through the driver; both are bounded by the sequence
length. Pieces are numbered within their length in slices, so a length that a
third of all pieces share is spread over many tasks.

Defined results: a null text is an empty document, which still ends with its end
token. Rows that repeat an id are packed as separate documents. An empty table
gives no rows. No piece is dropped, and only documents longer than a sequence are cut.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuepulse.sources.scratch import stored
from venuepulse.llm.words import ID, SpacelessEncoder

PATTERNS_PER_LENGTH = 12
FIT_STEPS = 200
NUMBERS = 2**46  # more pieces than a length can have; lengths below 2**17 stay exact
SLICE_ROWS = 100_000  # pieces numbered by one task, on average


def _cut(batches: Iterator[pa.RecordBatch], tokenizer: str, size: int, end_id: int, with_ids: bool):
    encode = SpacelessEncoder(tokenizer)
    end = np.array([end_id], ID).tobytes()
    step = size * ID.itemsize
    for batch in batches:
        rows: list[tuple] = []
        for row, text in enumerate(batch.column(1)):
            ids = encode(text.as_py() or "") + end
            for piece, at in enumerate(range(0, len(ids), step)):
                part = ids[at:at + step]
                rows.append((row, piece, at // ID.itemsize, len(part) // ID.itemsize, zlib.crc32(part),
                             part if with_ids else None))
        row, piece, start, length, crc, parts = zip(*rows) if rows else ((),) * 6
        columns = [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                   pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())]
        names = ["id", "piece", "start", "length", "ids_crc32"]
        if with_ids:
            flat = pa.array(np.frombuffer(b"".join(parts), ID).view("<i4"))
            columns.append(pa.ListArray.from_arrays(pa.array(np.cumsum([0, *length]), pa.int32()), flat))
            names.append("ids")
        yield pa.RecordBatch.from_arrays(columns, names=names)


def cut_documents(
    docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 0, with_ids: bool = True,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Pieces of at most ``size`` tokens: id, piece, start, length, ids_crc32 and, if wanted, ids."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    schema = f"id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return source.mapInArrow(
        partial(_cut, tokenizer=tokenizer, size=size, end_id=end_id, with_ids=with_ids), schema)


def _patterns(present: np.ndarray, size: int) -> np.ndarray:
    """Rows of two to four lengths (padded with 0) that add up to ``size``; every length appears where it can."""
    rng = np.random.default_rng(0)  # a fixed choice among the many patterns
    held = np.zeros(size + 1, bool)
    held[present] = True
    first = np.repeat(present, PATTERNS_PER_LENGTH)
    second, third = rng.choice(present, len(first)), rng.choice(present, len(first))
    zero = np.zeros_like(first)
    found = []
    for parts in ((first, zero, zero), (first, second, zero), (first, second, third)):
        last = size - sum(parts)
        fits = (last > 0) & held[np.clip(last, 0, size)]
        found.append(np.stack([*parts, last], axis=1)[fits])
    return np.unique(np.sort(np.concatenate(found), axis=1), axis=0)


def _fit(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Non-negative repeats that bring the patterns closest to the histogram, by multiplicative updates."""
    weights = counts.astype(float)
    weights[0] = 0
    repeats = np.full(len(patterns), weights.sum() / max(1, np.count_nonzero(patterns)))
    target = weights[patterns].sum(axis=1)
    for _ in range(FIT_STEPS):
        made = np.zeros(len(counts))
        for part in patterns.T:
            made += np.bincount(part, repeats, len(counts))
        made[0] = 0
        repeats *= target / np.maximum(made[patterns].sum(axis=1), 1e-9)
    return repeats


def plan_packing(counts: np.ndarray, size: int) -> list[tuple[list[int], int]]:
    """Patterns of lengths and how many sequences use each, for ``counts[length]`` pieces."""
    left = counts.astype(np.int64).copy()
    plan = [([size], int(left[size]))] if left[size] else []
    left[size] = 0
    present = np.flatnonzero(left)
    if len(present):
        patterns = _patterns(present, size)
        for pattern, repeats in zip(patterns, np.floor(_fit(patterns, left)).astype(np.int64)):
            lengths, uses = np.unique(pattern[pattern > 0], return_counts=True)
            times = min(repeats, (left[lengths] // uses).min())
            if times:
                plan.append((pattern[pattern > 0].tolist(), int(times)))
                left[lengths] -= uses * times
    # The rest: fill each sequence with the largest lengths that fit, and repeat it while they last.
    while len(present := np.flatnonzero(left)):
        room, at, used = size, len(present) - 1, {}
        while at >= 0:
            length = int(present[at])
            if uses := min(room // length, int(left[length])):
                used[length] = uses
                room -= uses * length
            at = min(at, int(np.searchsorted(present, room, "right"))) - 1
        times = min(int(left[length]) // uses for length, uses in used.items())
        plan.append(([length for length, uses in used.items() for _ in range(uses)], times))
        for length, uses in used.items():
            left[length] -= uses * times
    return plan


def _slots(plan: list[tuple[list[int], int]], size: int) -> dict[str, np.ndarray]:
    """For each length, which of its pieces (by number) go to which sequences and place."""
    used = np.zeros(size + 1, np.int64)
    slots, sequence = [], 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            slots.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    slots.sort()
    return dict(zip(("length", "number", "sequence", "offset"), np.array(slots, np.int64).reshape(-1, 4).T))


def _place(batches: Iterator[pa.RecordBatch], slots: dict[str, np.ndarray]):
    # Slots are sorted by length and then number, so one search in that order finds a piece's slot.
    keys = slots["length"] * NUMBERS + slots["number"]
    for batch in batches:
        number = batch.column("number").to_numpy()
        at = np.searchsorted(keys, batch.column("length").to_numpy() * NUMBERS + number, "right") - 1
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array(slots["sequence"][at] + number - slots["number"][at]),
             pa.array(slots["offset"][at])],
            names=[*batch.schema.names[:-1], "sequence_id", "offset"])


def pack_pieces(pieces: DataFrame, size: int = 2048) -> DataFrame:
    """``pieces`` with sequence_id and offset; each sequence is gapless from 0 and at most ``size`` long."""
    pieces = stored(pieces, "token-pieces")
    counts = np.zeros(size + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # one row per length, so at most `size`
        counts[row["length"]] = row["count"]
    slots = _slots(plan_packing(counts, size), size)

    # Number the pieces of each length: within a slice, then after the slices before it.
    slices = int(counts.sum()) // SLICE_ROWS + 8
    sliced = pieces.withColumn("slice", F.pmod(F.xxhash64("id", "piece"), F.lit(slices)))
    before = sliced.groupBy("length", "slice").count().withColumn(
        "before", F.sum("count").over(Window.partitionBy("length").orderBy("slice")) - F.col("count")).drop("count")
    numbered = (
        sliced.withColumn("row", F.row_number().over(Window.partitionBy("length", "slice").orderBy("id", "piece")) - 1)
        .join(before, ["length", "slice"])
        .withColumn("number", F.col("row") + F.col("before"))
        .select(*pieces.columns, "number")
    )
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"
    return numbered.mapInArrow(partial(_place, slots=slots), schema)


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 0, with_ids: bool = True,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize, cut and pack ``docs``: one row per piece with its tokens and its place in a sequence."""
    pieces = cut_documents(docs, tokenizer, size, end_id, with_ids, id_col, text_col)
    return pack_pieces(pieces, size).withColumnRenamed("id", id_col)
