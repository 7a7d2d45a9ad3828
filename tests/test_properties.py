"""Properties of the operators and of the approximate reports, checked
against brute-force versions computed in Python from the same rows."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from douanier.operators import graph
from douanier.operators.graph import connected_components
from douanier.operators.joins import prefix_matches
from douanier.operators.reshape import global_row_number


def test_prefix_join_equals_startswith(spark):
    codes = ["27101921", "2710", "", "9", "27101921x", None]
    prefixes = ["", "2", "27", "2710", "27101921", "271019210", "3", "9"]
    c = spark.createDataFrame([(x,) for x in codes], "code string")
    p = spark.createDataFrame([(x,) for x in prefixes], "prefix string")
    got = sorted((r[0], r[1]) for r in prefix_matches(c, "code", p, "prefix").collect())
    want = sorted((a, b) for a in codes if a is not None for b in prefixes if a.startswith(b))
    assert got == want


def test_global_numbers_are_one_to_n_in_order(spark):
    rows = [(g, k) for g in [None, "a", "b", "c"] for k in range(7)] + [("b", 3)]
    df = spark.createDataFrame(rows, "g string, k int").repartition(5)
    out = global_row_number(df, "g", [F.col("k")], "n").collect()
    numbers = sorted(r["n"] for r in out)
    assert numbers == list(range(1, len(rows) + 1))
    ordered = [(r["g"], r["k"]) for r in sorted(out, key=lambda r: r["n"])]
    assert ordered == sorted(rows, key=lambda x: (x[0] is not None, x[0] or "", x[1]))


def _rank_ok(values, got, q):
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(sorted(values)) if v == got]
    return any(abs(r - math.ceil(q * n)) <= 0.01 * n + 1 for r in ranks)


def _union_find_components(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for n in nodes:
        members[find(n)].append(n)
    return {n: (min(ms), len(ms)) for ms in members.values() for n in ms}


def test_components_of_chains_and_hot_nodes(spark, monkeypatch):
    chain = [(i, i + 1) for i in range(0, 40)]
    star = [(99, i) for i in range(50, 99, 2)] + [(51, 53), (53, 99)]
    odd = [(7, 7), (3, 2), (3, 2), (None, 1), (2, None)]
    nodes = spark.createDataFrame([(i,) for i in [*range(110), 5]], "node long")
    edges = spark.createDataFrame(chain + star + odd, "src long, dst long")
    want = {i: 0 if i <= 40 else i for i in range(110)} | {i: 50 for i in [*range(50, 99, 2), 51, 53, 99]}
    # All nodes joined by a shuffle, only the star's centre broadcast, and all broadcast.
    for hot_nodes in (1, 4, 1000):
        monkeypatch.setattr(graph, "HOT_NODES", hot_nodes)
        rows = graph.connected_components(nodes, edges).collect()
        assert len(rows) == 110 and {r["node"]: r["component"] for r in rows} == want


def test_connected_components_small_graph(spark):
    # A long path (many propagation rounds), a star, and isolated nodes.
    path = [(f"p{i:03d}", f"p{i + 1:03d}") for i in range(40)]
    star = [("s_hub", f"s{i}") for i in range(10)]
    edges = path + star
    nodes = {n for e in edges for n in e} | {"alone1", "alone2"}
    got = {r["node"]: r["component"] for r in connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "src string, dst string")).collect()}
    want = _union_find_components(edges, nodes)
    assert got == {n: c for n, (c, _) in want.items()}
