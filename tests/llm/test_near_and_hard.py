"""SimHash groups, hard negatives and Merkle proofs against brute force, on small made-up rows."""

from __future__ import annotations

import math
import random
import tracemalloc
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from venuepulse.llm import hard_negatives, jaccard, manifest, simhash

WORDS = "the of and lantern copper river seven quiet orchard bell marble thunder window paper sail ember".split()


def _prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(("", "", "ly", "s,")) for _ in range(words))


def _changed(text: str, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    words[rng.randrange(len(words))] = "changed"
    return " ".join(words)


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, copies and near copies; further columns clash with names used inside."""
    texts = [None, "", " \n\t", "one", "One", "one two", "é É ß 😀 x", "a\x0bb\x0cc d", "so long " * 40_000]
    texts += [_prose(i, 30) for i in range(40)] + [_prose(3, 30).upper()] * 9 + [_changed(_prose(90, 300), i) for i in range(120)]
    rows = [(i if i != 20 else None, text, i, i % 7, "x") for i, text in enumerate(texts)]
    rows += rows[30:34]
    return spark.createDataFrame(rows, "doc_id long, text string, print long, root int, shard string").repartition(5).cache()


def _fingerprint(text: str | None) -> int:
    plain = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        plain = plain.replace(space, " ")
    words = [w for w in plain.split(" ") if w]
    runs = [words[i:i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxh64_intdigest(" ".join(run).encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _groups(prints: list[int], radius: int) -> list[int]:
    group = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= radius and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return group


@pytest.mark.parametrize("tree_size", [simhash.TREE_SIZE, 5])  # in one tree per shard, and with large shards divided
def test_near_duplicates_equal_brute_force(docs, tree_size):
    rows = docs.collect()
    prints = [_fingerprint(r.text) for r in rows]
    group = _groups(prints, 3)
    first = {}
    for row, g in zip(rows, group):
        first[g] = min(x for x in (first.get(g), row.doc_id) if x is not None) if (first.get(g), row.doc_id) != (None, None) else None
    wanted = sorted(((r.doc_id, f"{p:016x}", first[g]) for r, p, g in zip(rows, prints, group)), key=str)
    assert len(set(group)) < len(set(prints)) < len(rows)
    assert sorted(map(tuple, simhash.near_duplicates(docs, tree_size=tree_size).collect()), key=str) == wanted


def test_near_duplicates_of_nothing(docs):
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_trees_find_every_link_and_no_other():
    rng = np.random.default_rng(1)
    prints = rng.integers(0, 2**64, 60, np.uint64)
    for _ in range(6):  # walk away from the first ones bit by bit
        prints = np.unique(np.append(prints, prints[:80] ^ (np.uint64(1) << rng.integers(0, 64, min(80, len(prints)), np.uint64))))
    rng.shuffle(prints)
    yes = np.ones(len(prints), bool)
    found = simhash.link_shards(prints, np.zeros(len(prints), np.int64), yes, yes, 3)
    assert found.tolist() == _groups(prints.tolist(), 3)


@pytest.mark.parametrize("count", [10, 10**8, 10**11])
def test_close_fingerprints_share_a_shard(count):
    masks = simhash.shard_masks(count, 3)
    rng = random.Random(count)
    for _ in range(200):
        away = sum(1 << bit for bit in rng.sample(range(64), 3))
        assert any(not mask & away for mask in masks)


def test_packed_products_are_exact():
    rng = np.random.default_rng(2)
    for size, top in ((64, 150), (5, 3), (64, 2**22), (3, 10**30)):
        rows = [[random.Random(int(s)).randint(-top, top) for s in rng.integers(0, 10**9, size)] for _ in range(11)]
        x = np.array(rows, np.int64 if top < 2**62 else object)
        wanted = [[max(-(2**63 - 1), min(2**63 - 1, sum(a * b for a, b in zip(p, q)))) for q in rows[:4]] for p in rows]
        assert hard_negatives.packed_products(x, x[:4]).tolist() == wanted


def _hard(rows):
    usable = [(i, label, [math.floor(256 * x) for x in v] + [0] * (6 - len(v))) for i, v, label in rows
              if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, label, v in usable:
        if i % 5:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in usable if j != i)
        for positive, j, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and 80 * -positive <= 100 * -s[0] <= 100 * -positive][:5]
            out += [(i, j, rank, n, -positive, -s) for rank, (s, n, _) in enumerate(near, 1)]
    return sorted(out)


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 60)
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 20)
    rng = random.Random(3)
    rows = [(i, [rng.choice((-1, 1, 1, 2)) * rng.random() for _ in range(6)], rng.choice((0, 0, 0, 1, 2))) for i in range(230)]
    rows += [(300 + i, rows[7][1], i % 3) for i in range(20)]  # ties
    rows += [(400, None, 1), (405, [1.0, None, 0, 0, 0, 0], 1), (410, [float("nan")] * 6, 1), (415, [float("inf")] + [0.0] * 5, 1),
             (420, rows[0][1], None), (425, [0.0] * 6, 1), (430, [], 2), (435, [1.0, 2.0], 0), (440, [3.0] * 6, 9)]
    rows = [(i, v and [None if x is None else float(x) for x in v], label) for i, v, label in rows]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], "vec_id long, embedding array<double>, label int, score int, place int")
    found = hard_negatives.hard_negatives(table, table.where("vec_id % 5 = 0"))
    assert sorted(map(tuple, found.collect())) == _hard(rows)
    assert hard_negatives.hard_negatives(table.limit(0), table).count() == 0
    assert hard_negatives.hard_negatives(table, table.limit(0)).count() == 0


def _hash(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root and every leaf's neighbours from the bottom up."""
    near, place = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for i, p in enumerate(place):
            start = p - p % 3
            near[i] += [d for q, d in enumerate(leaves[start:start + 3], start) if q != p]
        place = [p // 3 for p in place]
        leaves = [_hash(*leaves[i:i + 3]) for i in range(0, len(leaves), 3)]
    return leaves[0], near


@pytest.mark.parametrize("levels", [1, 2, manifest.BLOCK_LEVELS])
def test_manifest_equals_plain_trees(spark, levels):
    sizes = {None: 4, "": 1, "a": 100, "b": 27, "é": 28, "z": 2}
    rows = [(i, source, f"text {i}" if i % 9 else None, "t") for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    random.Random(1).shuffle(rows)
    rows += [rows[0], (None, "a", None, None)]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string, tree string").withColumn(
        "leaf", manifest.row_digest(F.col("doc_id"), F.col("source"), F.col("text")))

    def digest(row):
        return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]])

    groups = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, digest(r))):
        groups.setdefault(row[1], []).append(row)
    trees = {source: _tree([digest(r) for r in group]) for source, group in groups.items()}
    root, above = _tree([subroot for subroot, _ in trees.values()])
    wanted = []
    for (source, group), higher in zip(groups.items(), above):
        subroot, near = trees[source]
        wanted += [(*r, digest(r), subroot, root, _hash(*n, *higher)) for r, n in zip(group, near)]
    proved = manifest.prove_rows(table, levels=levels)
    found = proved.withColumn("proof", manifest.proof_digest(F.col("proof"))).collect()
    assert sorted(map(tuple, found), key=str) == sorted(wanted, key=str)
    checked = proved.select(
        manifest.fold(F.col("leaf"), F.col("proof")) == F.col("root"),
        manifest.fold(manifest.row_digest(F.lit("other")), F.col("proof")) == F.col("root")).distinct().collect()
    assert [tuple(r) for r in checked] == [(True, False)]
    assert manifest.prove_rows(table.limit(0)).count() == 0


def test_linked_sets_share_a_whole_part(spark):
    order = jaccard.ShingleOrder(spark.createDataFrame([(_prose(i, 40),) for i in range(20)], "text string"))
    rng = np.random.default_rng(4)
    for size in [*range(4, 60), 300, 5000]:
        for _ in range(10):
            own = np.unique(rng.integers(0, 2**64, size, np.uint64))
            lost = int(rng.integers(0, size // 5 + 1))
            gained = int(rng.integers(0, size // 4 - lost + 1))
            other = np.unique(np.append(rng.permutation(own)[lost:], rng.integers(0, 2**64, gained, np.uint64)))
            shared = len(np.intersect1d(own, other))
            if lost + gained and 100 * shared >= 80 * (len(own) + len(other) - shared):
                assert len(np.intersect1d(order.parts(own), order.parts(other)))


def test_texts_that_share_single_shingles_by_chance_are_not_one_region(spark):
    """Every set has one shingle of the next one and a near copy."""
    rng = np.random.default_rng(5)
    sets = []
    for i in range(300):
        own = rng.integers(0, 2**64, 50, np.uint64)
        sets += [own, np.append(own[:-1], rng.integers(0, 2**64, 1, np.uint64))]
        if i:
            own[0] = sets[-4][1]
    rows = [(1, i, 1, True, True, bytearray(np.unique(own).tobytes())) for i, own in enumerate(sets)]
    order = jaccard.ShingleOrder(spark.createDataFrame([("made up",)], "text string"))
    loose = jaccard.loosen_regions(spark.createDataFrame(rows, jaccard.SET), 2000, order)
    region = {r.node: r.region for r in loose.collect()}
    assert all(region[i] == region[i + 1] for i in range(0, 600, 2)) and len(set(region.values())) > 280
    assert not jaccard.divide_regions(loose, 2000)[1]


def test_only_texts_that_share_much_are_searched_for_links(spark):
    """Unrelated texts have no shingle to look up; linked ones share one."""
    alone = [" ".join(f"w{i}x{j}" for j in range(60 + i)) + " the same last words in all of them" for i in range(80)]
    near = [_changed(_prose(i, 40 + 5 * i), j) for i in range(100, 130) for j in range(2)]
    texts = spark.createDataFrame([(text,) for text in alone + near], "text string")
    order = jaccard.ShingleOrder(texts, size=10_000)
    assert sum(len(order.first(jaccard.shingles(text))) > 0 for text in alone) < 4
    linked = 0
    for one, other in zip(near[::2], near[1::2]):
        a, b = jaccard.shingles(one), jaccard.shingles(other)
        shared = len(np.intersect1d(a, b))
        if one != other and 100 * shared >= 80 * (len(a) + len(b) - shared):
            linked += 1
            assert len(np.intersect1d(order.first(a), order.first(b)))
    assert linked > 20


def test_joining_a_region_takes_little_memory():
    rng = np.random.default_rng(6)
    text = rng.integers(0, 2**64, 400, np.uint64)
    sets = [np.unique(np.append(text[:-1], rng.integers(0, 2**64, 1, np.uint64))) for _ in range(1000)]
    yes, nodes = np.ones(1000, bool), np.arange(1000)
    probe = nodes < 3
    tracemalloc.start()
    label, links = jaccard.join_region(sets, nodes, yes.astype(np.int64), probe, yes)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert set(label) == {0} and links.tolist() == [999] * 3 + [3] * 997
    assert peak < 40 * 400_000  # bytes per shingle
