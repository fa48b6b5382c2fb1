"""Connected components against a plain union-find, each graph run on its own."""

from __future__ import annotations

import random

import pytest

from canvaslake.operators.components import connected_components


def union_find(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {x: root(x) for x in parent}


def random_graph(seed):
    rng = random.Random(seed)
    return [(rng.randrange(6), rng.randrange(6)) for _ in range(rng.randint(3, 7))]


GRAPHS = {
    "u_shape": [(0, 3), (3, 4), (4, 5), (2, 5)],
    "shared_pixel": [(2, 11), (0, 10), (1, 10), (1, 11)],
    "common_end": [(0, 3), (1, 3)],
    "null_and_self": [(7, 7), (None, 3), (4, 4), (4, 5)],
    "chain": [(i, i + 1) for i in range(40)],
    **{f"random_{seed}": random_graph(seed) for seed in range(6)},
}


@pytest.mark.parametrize("name", GRAPHS)
def test_components_match_union_find(spark, name):
    edges = GRAPHS[name]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.component for r in got} == union_find(edges)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []
