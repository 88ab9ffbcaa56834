"""Connected components on long paths, wide stars and single nodes, against a union-find."""

from __future__ import annotations

import random

from venuepulse.operators import components


def _roots(edges):
    above = {}

    def find(x):
        while above.setdefault(x, x) != x:
            x = above[x]
        return x

    for a, b in edges:
        above[max(find(a), find(b))] = min(find(a), find(b))
    return {x: find(x) for x in above}


def test_components_need_few_rounds_on_long_paths(spark, monkeypatch):
    ids = random.Random(4).sample(range(10**6), 2000)
    edges = list(zip(ids, ids[1:]))
    edges += [(-1, -i) for i in range(2, 300)] + [(-5, -6), (-5, -6), (-1000, -1000), (-2000, -2001)]
    tables = []
    write = components.stored
    monkeypatch.setattr(components, "stored", lambda df, name: tables.append(name) or write(df, name))
    rows = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert tables.count("component-merges") <= 20
    wanted = _roots(edges)
    assert sorted(r.node for r in rows) == sorted(wanted)
    names = {}
    for r in rows:
        names.setdefault(r.root, set()).add(wanted[r.node])
    assert all(len(n) == 1 for n in names.values()) and len(names) == len(set(wanted.values()))


def test_no_edges_give_no_rows(spark):
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
