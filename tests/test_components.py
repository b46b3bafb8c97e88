"""Connected components against union-find on made-up graphs."""

from __future__ import annotations

import random

from atlasql.operators.components import connected_components


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_long_path_cycle_and_isolated_nodes(spark):
    rng = random.Random(3)
    path = list(range(1000, 1300))
    rng.shuffle(path)
    edges = list(zip(path, path[1:]))
    edges += [(5, 6), (6, 7), (7, 5), (9, 9)]
    nodes = sorted(set(path) | {5, 6, 7, 9, 42})
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node long"),
        spark.createDataFrame(edges, "src long, dst long"),
    )
    assert {r.node: r.label for r in got.collect()} == union_find(nodes, edges)
