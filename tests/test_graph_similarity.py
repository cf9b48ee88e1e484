"""Connected components and near-duplicate search against brute force.

Graphs and sets are random, made up by the tests.
"""

import itertools
import random

from confsmith.operators.components import connected_components


def union_find(members):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = {}
    for g, n in members:
        groups.setdefault(g, []).append(n)
        find(n)
    for ns in groups.values():
        for n in ns[1:]:
            a, b = find(ns[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {}
    for n in parent:
        comp.setdefault(find(n), []).append(n)
    return {n: min(ns) for ns in comp.values() for n in ns}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    members = [(f"g{rng.randrange(40)}", f"h{rng.randrange(120):03d}") for _ in range(150)]
    members += [("hot", f"h{i:03d}") for i in range(0, 120, 7)]  # one large group
    df = spark.createDataFrame(members, "group string, node string")
    got = {r["node"]: r["component"] for r in connected_components(spark, df).collect()}
    assert got == union_find(members)
