"""Exact similarity join of documents by the Jaccard index of their word n-grams.

Two documents link when their sets of five-word shingles share at least four fifths of
their union. The join works in regions:

1. Equal sets are joined first and count as one from then on.
2. Linked sets share many of their first shingles in order of hash, so it is enough to look at the
   first two fifths of each set. Most texts have few there that any other text has, link with
   nothing, and are looked at no further. Of the others, sets that share one of their rarest
   shingles are put in a region: a passage that unrelated documents quote comes late and does
   not tie them together.
3. A region that is too large for one task is first formed anew: the shingles of a set are dealt over
   parts, of which linked sets share some whole ones. Single shingles shared by chance no longer count.
4. If it is still too large, it is divided by size and then around pivots: each set goes to its
   nearest pivot's cell, and the triangle inequality tells which sets near a border must be
   copied into other cells so that no link is lost. Cells are divided again until they fit;
   where pivots cannot tell sets apart, all pairs of blocks are made instead.
5. Each region is joined exactly in one task.

Defined results: a text without words, or null, has an empty set and links with nothing.
Rows that repeat an id or text link like any others. An empty table gives no rows. A null id
is kept as such and never chosen to name a component that has other ids.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuepulse.operators.components import connected_components
from venuepulse.sources.scratch import stored

WORDS = 5
COMMON_SHINGLES = 100_000  # shingles that are ranked by frequency
BITMAP_BLOCKS = 8192  # blocks of 4 KB at most in a bitmap of hashes; both bound what every task is sent
BLOCK_BITS = 32768
KEYS_AT_ONCE = 1 << 20  # shingles that one task counts at a time
REGION_SHINGLES = 4_000_000  # a region with more is divided
LEAST_DIVIDED = 16  # sets; fewer are joined in one task whatever their size
PIVOTS = 8
ROWS_AT_ONCE = 64
TEXTS_AT_ONCE = 500
SHARED_AT_ONCE = 1 << 20  # shingles that a set shares with others of its region, looked up at a time
KEPT_POWERS = 1 << 19  # bytes of text that a worker stays prepared for
NEAR = 0.2  # the largest distance (1 - similarity) of a link
FAR = 0.6  # sets farther than this from every pivot form a cell of their own

_rng = np.random.default_rng(5)
_BYTES = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_PLACES = _rng.integers(1, 2**63, WORDS, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 2**64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
SET = "region long, node long, weight long, probe boolean, build boolean, shingles binary"


class _Powers:
    """Powers of the hash base and of its inverse, for texts of any length; long tables are not kept."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) >= size:
            return self.up, self.down
        up, down = np.full((2, max(size, 2 * len(self.up))), 1, np.uint64)
        up[1:], down[1:] = _BASE, _BACK
        up, down = np.cumprod(up), np.cumprod(down)
        if size <= KEPT_POWERS:
            self.up, self.down = up, down
        return up, down


_powers = _Powers()


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's five-word shingles; ASCII letters in lower case."""
    data = np.frombuffer((text or "").encode().lower(), np.uint8)
    gaps = np.flatnonzero(np.concatenate([[True], _SPACE[data], [True]]))
    start, end = gaps[:-1], gaps[1:] - 1
    start, end = start[end > start], end[end > start]
    if not len(start):
        return np.empty(0, np.uint64)
    up, down = _powers.upto(len(data) + 1)
    total = np.append(np.uint64(0), np.cumsum(_BYTES[data] * up[:len(data)], dtype=np.uint64))
    words = _mix((total[end] - total[start]) * down[start])
    if len(words) < WORDS:
        return _mix(np.array([(words * _PLACES[:len(words)]).sum(dtype=np.uint64) + np.uint64(len(words))], np.uint64))
    count = len(words) - WORDS + 1
    mixed = words[:count] * _PLACES[0]
    for i in range(1, WORDS):
        mixed = mixed + words[i:i + count] * _PLACES[i]
    return np.unique(_mix(mixed))


def _node(found: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(found.tobytes(), digest_size=8).digest(), "little", signed=True)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Few rows at a time, since the shingles of a text take more memory than the text."""
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(at, TEXTS_AT_ONCE)


def _describe(batches: Iterator[pa.RecordBatch]):
    for batch in _slices(batches):
        found = [shingles(text.as_py()) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(map(len, found), pa.int64()), pa.array(map(_node, found), pa.int64())],
            names=["id", "n_shingles", "node"])


class HashBitmap:
    """A set of 64-bit hashes, small enough to send to every task. It may also hold hashes that were never put in."""

    def __init__(self, hashes: DataFrame) -> None:
        self.blocks = min(BITMAP_BLOCKS, hashes.count() * 16 // BLOCK_BITS + 1)
        value = F.col(hashes.columns[0])
        bits = hashes.select(F.pmod(value, F.lit(self.blocks)).alias("block"),
                             F.shiftrightunsigned(value, 40).bitwiseAND(BLOCK_BITS - 1).alias("bit"))
        self.bits = np.zeros((self.blocks, BLOCK_BITS // 8), np.uint8)
        for row in bits.groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bitmap")).toLocalIterator():
            self.bits[row["block"]] = np.frombuffer(row["bitmap"], np.uint8)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        bit = (hashes.view(np.uint64) >> np.uint64(40)).astype(np.int64) & (BLOCK_BITS - 1)
        return (self.bits[hashes.view(np.int64) % self.blocks, bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)


def _only(batches: Iterator[pa.RecordBatch], marks: HashBitmap | None) -> Iterator[pa.RecordBatch]:
    """The rows whose ``mark`` is among these."""
    for batch in batches:
        yield batch if marks is None else batch.filter(pa.array(marks.holds(batch.column("mark").to_numpy())))


def _different(batches: Iterator[pa.RecordBatch], marks: HashBitmap | None) -> Iterator[tuple[int, np.ndarray]]:
    """Each different set of a task and its node."""
    seen: set[int] = set()
    for batch in _slices(_only(batches, marks)):
        for text in batch.column("text"):
            found = shingles(text.as_py())
            node = _node(found)
            if len(found) and node not in seen:
                seen.add(node)
                yield node, found


def _looked_at(found: np.ndarray) -> np.ndarray:
    """The first two fifths of a set in hash order.

    Of two linked sets, at most a fifth of each is not in the other. So the first shingles that they share,
    as many as a fifth of the smaller set and one more, are among the first two fifths of both.
    """
    return found[:2 * (len(found) // 5) + 1]


def _count_keys(batches: Iterator[pa.RecordBatch], marks: HashBitmap | None, key_bits: int, block_bits: int):
    """Sorted keys by block, as the steps between them: these take two to four bytes each instead of eight."""
    def packed(parts: list[np.ndarray]) -> pa.RecordBatch:
        keys = np.sort(np.concatenate([np.empty(0, np.uint64), *parts]) >> np.uint64(64 - key_bits))
        block = (keys >> np.uint64(key_bits - block_bits)).astype(np.int64)
        cuts = np.flatnonzero(np.append(True, block[1:] != block[:-1])) if len(keys) else np.empty(0, np.int64)
        rows = []
        for own in np.split(keys, cuts[1:]) if len(keys) else []:
            steps = np.diff(own & np.uint64((1 << key_bits - block_bits) - 1), prepend=np.uint64(0))
            rows.append(steps.astype(np.min_scalar_type(steps.max())).tobytes())
        return pa.RecordBatch.from_arrays(
            [pa.array(block[cuts]), pa.array(np.diff(np.append(cuts, len(keys)))), pa.array(rows, pa.binary())],
            names=["block", "size", "steps"])

    parts, size = [], 0
    for _, found in _different(batches, marks):
        parts.append(_looked_at(found).copy())
        size += len(parts[-1])
        if size >= KEYS_AT_ONCE:
            yield packed(parts)
            parts, size = [], 0
    yield packed(parts)


def _repeated_keys(batches: Iterator[pa.RecordBatch], low_bits: int):
    """The keys of each block that occur more than once, as hashes, and how often they do."""
    for block in _grouped(batches, ["block"]):
        keys = [np.cumsum(np.frombuffer(steps.as_py(), f"u{len(steps.as_py()) // size.as_py()}"), dtype=np.uint64)
                for size, steps in zip(block["size"], block["steps"])]
        keys, uses = np.unique(np.concatenate(keys), return_counts=True)
        keys = keys[uses > 1] | np.uint64(block["block"][0].as_py() << low_bits)
        yield pa.RecordBatch.from_arrays([pa.array(_mix(keys).view(np.int64)), pa.array(uses[uses > 1])], names=["key", "uses"])


class ShingleOrder:
    """One order of all shingles for the whole corpus: unique ones, repeated ones, then the most common ones.

    ``texts`` has a column text and, with ``marks``, a column mark that tells which rows to read. ``size`` is about
    the number of shingles. Shingles are told apart by as many bits of their hash as that takes, so a few unique
    ones pass for repeated. This decides how fast the search is, never which documents link.
    """

    def __init__(self, texts: DataFrame, marks: HashBitmap | None = None, size: int = 1 << 20) -> None:
        self.key_bits = min(size.bit_length() + 4, 60)
        block_bits = max(0, size.bit_length() - KEYS_AT_ONCE.bit_length())
        counted = texts.mapInArrow(
            partial(_count_keys, marks=marks, key_bits=self.key_bits, block_bits=block_bits), "block long, size long, steps binary")
        uses = stored(counted.repartition("block").sortWithinPartitions("block").mapInArrow(
            partial(_repeated_keys, low_bits=self.key_bits - block_bits), "key long, uses long"), "repeated-shingles")
        self.repeated = HashBitmap(uses.select("key"))
        uses = uses.withColumn("class", F.floor(F.log2("uses") * 8))
        room, least = COMMON_SHINGLES, None
        for row in uses.groupBy("class").count().orderBy(F.desc("class")).collect():  # a few hundred rows at most
            if row["count"] > room:
                break
            room, least = room - row["count"], row["class"]
        table = uses.where(F.col("class") >= least if least is not None else F.lit(False)).select("key", "uses").toArrow()
        values, counts = table["key"].to_numpy().view(np.uint64), table["uses"].to_numpy()
        order = np.argsort(values)
        self.common, self.uses = values[order], counts[order]

    def rank(self, found: np.ndarray) -> np.ndarray:
        """Where these shingles stand in the order, by their use; 0 for those that only one set has to look at."""
        key = _mix(found >> np.uint64(64 - self.key_bits))
        rank = self.repeated.holds(key).astype(np.int64)
        if len(self.common):
            at = np.minimum(np.searchsorted(self.common, key), len(self.common) - 1)
            rank = np.where(self.common[at] == key, self.uses[at], rank)
        return rank

    def first(self, found: np.ndarray) -> np.ndarray:
        """The shingles of a set of which a linked set must share one; none if it links with nothing."""
        own = _looked_at(found)
        common = (len(found) - len(found) // 5) // 5 + 1  # the fewest that the smallest linked set shares with these
        rank = self.rank(own)
        chosen = np.argsort(rank, kind="stable")[:len(own) - common + 1]
        return own[chosen[rank[chosen] > 0]]

    def parts(self, found: np.ndarray) -> np.ndarray:
        """Hashes of parts of a set, of which a linked set must share one.

        Linked sets differ in no more shingles than a quarter of either. Each of these spoils one part, so with
        more parts than that some are the same in both. Parts with the rarest shingles come first, then large ones.
        """
        need = len(found) // 4 + 1
        if need == 1:  # so small a set links with its equals only
            return found[:0]
        rank, keys = self.rank(found), [found[:0]]
        # A linked set may be a quarter larger and count on twice as many parts.
        for count in {1 << (size * 4 // 5).bit_length() - 1 for size in (len(found), len(found) * 5 // 4)}:
            while True:
                place = found & np.uint64(count - 1)
                by = np.argsort(place, kind="stable")
                first = np.flatnonzero(np.append(True, place[by][1:] != place[by][:-1]))
                whole = _mix(np.add.reduceat(found[by], first) ^ np.uint64(count))
                size = np.diff(np.append(first, len(found)))
                keys.append(whole[np.lexsort((whole, -size, np.minimum.reduceat(rank[by], first)))[:need]])
                if len(first) >= need:
                    break
                count *= 2  # too many parts are empty; a linked set with the same trouble does likewise
        return np.concatenate(keys)


def _post(batches: Iterator[pa.RecordBatch], order: ShingleOrder, marks: HashBitmap):
    different = _different(batches, marks)
    while some := list(islice(different, TEXTS_AT_ONCE)):
        keys = [order.first(found) for _, found in some]
        count = [len(k) for k in keys]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.repeat([node for node, _ in some], count)),
             pa.array(np.repeat([len(found) for _, found in some], count))], names=["key", "node", "size"])


def _load(batches: Iterator[pa.RecordBatch]):
    """The shingles of the chosen documents."""
    for batch in _slices(batches):
        region, node, weight, text = (batch.column(name) for name in ("region", "node", "weight", "text"))
        found = [shingles(t.as_py()) for t in text]
        fits = pa.array([_node(f) == n.as_py() for f, n in zip(found, node)], pa.bool_())
        yes = pa.array(np.ones(batch.num_rows, bool))
        yield pa.RecordBatch.from_arrays(
            [region, node, weight, yes, yes, pa.array([f.tobytes() for f in found], pa.binary())],
            names=["region", "node", "weight", "probe", "build", "shingles"]).filter(fits)


def _grouped(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Rows with equal keys, from batches sorted by them."""
    waiting: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy() for k in keys]
        cuts = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            key = tuple(c[start] for c in columns)
            if waiting and key != last:
                yield pa.Table.from_batches(waiting)
                waiting = []
            waiting.append(batch.slice(start, end - start))
            last = key
    if waiting:
        yield pa.Table.from_batches(waiting)


def join_region(sets: list[np.ndarray], nodes: np.ndarray, weights: np.ndarray, probe: np.ndarray, build: np.ndarray):
    """All links of a region: the smallest linked node of each row's component and the weight it links with."""
    size = np.array([len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable").astype(np.int32)
    values = values[order]
    place = np.empty(len(values), np.int32)  # every shingle's number among the different ones
    place[order] = np.cumsum(np.append(False, values[1:] != values[:-1]), dtype=np.int32)
    del values
    holders = np.repeat(np.arange(len(sets), dtype=np.int32), size)[order]  # rows that hold each shingle, one shingle after the other
    kept = build[holders]
    first = np.append(0, np.cumsum(np.bincount(place[order[kept]], minlength=place.max() + 1)))
    holders = holders[kept]
    del order, kept
    ends = np.cumsum(size)
    label, links = nodes.copy(), np.zeros(len(sets), np.int64)
    for row in np.flatnonzero(probe):
        own = place[ends[row] - size[row]:ends[row]]
        shared = np.zeros(len(sets), np.int64)
        for some in np.array_split(own, (first[own + 1] - first[own]).sum() // SHARED_AT_ONCE + 1):
            low, count = first[some], first[some + 1] - first[some]
            at = np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)
            shared += np.bincount(holders[at], minlength=len(sets))
        linked = np.flatnonzero((100 * shared >= 80 * (size[row] + size - shared)) & (shared > 0) & (nodes > nodes[row]) & build)
        if len(linked):
            links[row] += weights[linked].sum()
            links[linked] += weights[row]
            merged = np.unique(label[np.append(linked, row)])
            label[np.isin(label, merged)] = merged[0]
    return label, links


def _join(batches: Iterator[pa.RecordBatch]):
    for region in _grouped(batches, ["region"]):
        # Rows that repeat an id and text arrive twice.
        region = region.take(np.unique(region["node"].to_numpy(), return_index=True)[1])
        nodes, weights = region["node"].to_numpy(), region["weight"].to_numpy()
        sets = [np.frombuffer(s.as_py(), np.uint64) for s in region["shingles"]]
        label, links = join_region(sets, nodes, weights, region["probe"].to_numpy(), region["build"].to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(label), pa.array(links)], names=["node", "root", "links"])


def cells(distance: np.ndarray) -> list[tuple[int, bool]]:
    """Cells of a set with these distances to the pivots, and whether each is its home.

    If x lives with pivot q and links with y, then d(y, q) <= d(x, q) + NEAR, where d(x, q) is at most
    FAR and at most y's smallest distance plus NEAR. The last cell is for sets far from every pivot.
    """
    nearest, slack = int(distance.argmin()), 1e-9
    least = distance[nearest]
    home = nearest if least <= FAR else len(distance)
    reach = min(least + 2 * NEAR, FAR + NEAR) + slack
    found = {int(q): False for q in np.flatnonzero(distance <= reach)}
    if least > FAR - NEAR - slack:
        found[len(distance)] = False
    return list((found | {home: True}).items())


def _divide(batches: Iterator[pa.RecordBatch]):
    """Send the sets of a region to the cells of its pivots, which come first; only the pivots stay in memory."""
    schema = pa.schema([("region", pa.int64()), ("cell", pa.int64()), ("node", pa.int64()), ("weight", pa.int64()),
                        ("probe", pa.bool_()), ("build", pa.bool_()), ("shingles", pa.binary())])
    last, pivots = None, []
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            out = []
            for row in batch.slice(at, ROWS_AT_ONCE).to_pylist():
                if (key := (row["region"], row["slice"])) != last:
                    last, pivots = key, []
                own = np.frombuffer(row["shingles"], np.uint64)
                if row["pivot"]:
                    pivots.append(own)
                    continue
                shared = np.array([len(np.intersect1d(own, p, assume_unique=True)) for p in pivots])
                distance = 1 - shared / (len(own) + np.array([len(p) for p in pivots]) - shared)
                out += [{n: row.get(n) for n in schema.names} | {"cell": cell, "probe": row["probe"] and home}
                        for cell, home in cells(distance)]
            yield pa.RecordBatch.from_pylist(out, schema)


def _by_pivots(large: DataFrame, level: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("region").orderBy(F.xxhash64("node", F.lit(level)), "node"))
    chosen = large.select("region", "node").distinct().withColumn("rank", rank).where(F.col("rank") <= PIVOTS).drop("rank")
    columns = ["region", "slice", "pivot", "node", "weight", "probe", "build", "shingles"]
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1))
    pivots = large.dropDuplicates(["region", "node"]).join(chosen, ["region", "node"]).withColumn("slice", every)
    rows = large.withColumn("slice", F.pmod(F.xxhash64("node"), F.col("slices")))
    mixed = pivots.withColumn("pivot", F.lit(True)).select(columns).union(rows.withColumn("pivot", F.lit(False)).select(columns))
    return (mixed.repartition("region", "slice").sortWithinPartitions("region", "slice", F.desc("pivot"), "node")
            .mapInArrow(_divide, SET.replace("node", "cell long, node", 1)))


def _by_size(large: DataFrame) -> DataFrame:
    """Cells of similar size; linked sets are at most one cell apart, since the cells' width exceeds a quarter."""
    cell = F.floor(F.log(F.octet_length("shingles") / 8) / F.log(F.lit(1.26)))
    near = F.explode(F.array(*[F.struct((cell + step).alias("cell"), F.lit(step == 0).alias("home")) for step in (-1, 0, 1)]))
    return large.withColumn("to", near).select(
        "region", "to.cell", "node", "weight", (F.col("probe") & F.col("to.home")).alias("probe"), "build", "shingles").where("probe OR build")


def _by_blocks(large: DataFrame) -> DataFrame:
    """Every pair of blocks as a region: the first block's sets look for links among the second's."""
    block = F.pmod(F.xxhash64("node", F.lit(7)), 2 * F.col("slices"))
    others = F.sequence(F.lit(0).cast("long"), 2 * F.col("slices") - 1)
    place = F.explode(F.concat(
        F.transform(others, lambda j: F.struct((block * 2 * F.col("slices") + j).alias("cell"), F.lit(True).alias("p"), (j == block).alias("b"))),
        F.transform(F.filter(others, lambda i: i != block), lambda i: F.struct(
            (i * 2 * F.col("slices") + block).alias("cell"), F.lit(False).alias("p"), F.lit(True).alias("b")))))
    return large.withColumn("to", place).select(
        "region", "to.cell", "node", "weight", (F.col("probe") & F.col("to.p")).alias("probe"),
        (F.col("build") & F.col("to.b")).alias("build"), "shingles").where("probe OR build")


def _post_parts(batches: Iterator[pa.RecordBatch], order: ShingleOrder):
    for batch in _slices(batches):
        keys = [order.parts(np.frombuffer(s.as_py(), np.uint64)) for s in batch.column("shingles")]
        row = pa.array(np.repeat(np.arange(batch.num_rows), [len(k) for k in keys]))
        keys = np.concatenate([np.empty(0, np.uint64), *keys]).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("region").take(row), batch.column("node").take(row), pa.array(keys)], names=["region", "node", "key"])


def _large_regions(sets: DataFrame, most: int) -> DataFrame:
    size = sets.groupBy("region").agg(F.sum(F.octet_length("shingles") / 8).alias("size"), F.count(F.lit(1)).alias("rows"))
    return stored(size.where((F.col("size") > most) & (F.col("rows") > LEAST_DIVIDED)).select(
        "region", F.ceil(F.col("size") / most).alias("slices")), "large-regions")


def loosen_regions(sets: DataFrame, most: int, order: ShingleOrder) -> DataFrame:
    """``sets`` with every region of more than ``most`` shingles taken apart where only chance holds it together.

    The more texts there are, the more of them share a single shingle by chance, until most hang together. Whole
    parts of a set are hardly ever shared by chance. Sets that share none link with nothing and are left out.
    """
    large = _large_regions(sets, most).select("region")
    if large.isEmpty():
        return sets
    inside = sets.join(large, "region")
    posted = inside.select("region", "node", "shingles").mapInArrow(partial(_post_parts, order=order), "region long, node long, key long")
    before = F.lag("node").over(Window.partitionBy("region", "key").orderBy("node"))
    closer = connected_components(posted.select(before.alias("a"), F.col("node").alias("b")).where("a <> b").distinct())
    apart = inside.join(closer, "node").withColumn("region", F.xxhash64("region", "root")).select(sets.columns)
    return sets.join(large, "region", "left_anti").unionByName(stored(apart, "region-sets"))


def divide_regions(sets: DataFrame, most: int) -> tuple[DataFrame, bool]:
    """``sets`` with every region of more than ``most`` shingles divided, and whether any was.

    Sizes, pivots and blocks take turns, so regions shrink even where all distances are alike.
    """
    done, level = None, 0
    while True:
        size = _large_regions(sets, most)
        if size.isEmpty():
            return (done.unionByName(sets) if done is not None else sets), level > 0
        small = sets.join(size, "region", "left_anti")
        done = small if done is None else done.unionByName(small)
        large = sets.join(size, "region")
        parts = (_by_size(large), _by_pivots(large, level), _by_blocks(large))[level % 3]
        sets = stored(parts.withColumn("region", F.xxhash64("region", "cell", F.lit(level))).drop("cell"), "region-sets")
        level += 1


def link_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", most: int = REGION_SHINGLES) -> DataFrame:
    """Per row: ``id_col``, n_shingles, component_id (smallest id reachable by links) and n_links (rows linked directly)."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marked = source.withColumn("mark", F.xxhash64("id"))
    kind = source.schema["id"].dataType.simpleString()
    described = stored(source.mapInArrow(_describe, f"id {kind}, n_shingles long, node long"), "shingle-sets")
    nodes = stored(described.where("n_shingles > 0").groupBy("node").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("weight"), F.first("n_shingles").alias("size")), "different-sets")

    # Of equal sets only the first document's is read again.
    once = HashBitmap(nodes.select(F.xxhash64("id")))
    texts = marked.select("text", "mark")
    ranks = ShingleOrder(texts, once, nodes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0])
    posted = texts.mapInArrow(partial(_post, order=ranks, marks=once), "key long, node long, size long")
    # Linked sets differ in size by a quarter at most, so in order of size a larger step ends a region.
    order = Window.partitionBy("key").orderBy("size", "node")
    before, smaller = F.lag("node").over(order), F.lag("size").over(order)
    shared = posted.select(before.alias("a"), F.col("node").alias("b"), "size", smaller.alias("smaller")).where(
        "a <> b AND 4 * size <= 5 * smaller").select("a", "b")
    regions = connected_components(shared.distinct()).withColumnRenamed("root", "region")

    chosen = stored(regions.join(nodes, "node").select("id", "node", "region", "weight"), "region-members")
    # The texts of all other documents are left out before the shuffle.
    members = marked.mapInArrow(partial(_only, marks=HashBitmap(chosen.select(F.xxhash64("id")))), marked.schema)
    sets = stored(members.join(chosen.hint("shuffle_hash"), "id").mapInArrow(_load, SET), "region-sets")
    sets, divided = divide_regions(loosen_regions(sets, most, ranks), most)
    joined = stored(sets.repartition("region").sortWithinPartitions("region").mapInArrow(
        _join, "node long, root long, links long"), "region-links")
    links = joined.groupBy("node").agg(F.sum("links").alias("links"), F.min("root").alias("root"))
    if divided:  # components that cross borders
        whole = connected_components(joined.select(F.col("node").alias("a"), F.col("root").alias("b")))
        links = links.drop("root").join(whole, "node")

    members = described.where("n_shingles > 0").join(nodes.select("node", "weight"), "node").join(links, "node", "left").select(
        "id", "n_shingles", F.coalesce("root", "node").alias("root"), (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    names = stored(members.groupBy("root").agg(F.min("id").alias("component_id")), "component-names")
    empty = described.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"), F.lit(0).cast("long").alias("n_links"))
    return members.join(names, "root").select("id", "n_shingles", "component_id", "n_links").unionByName(empty).withColumnRenamed("id", id_col)
