"""Connected components against a plain union-find, with small and large task shares."""

import random

import pytest

from marketlake.llm import components
from marketlake.llm.scratch import Scratch


def reachable(edges):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            x = root[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {x: find(x) for x in root}


@pytest.mark.parametrize("share", [3, 500_000])
def test_matches_union_find(spark, monkeypatch, share):
    monkeypatch.setattr(components, "EDGES_PER_TASK", share)
    random.seed(share)
    edges = [(random.randrange(300), random.randrange(300)) for _ in range(170)]
    edges += [(1000 + i, 1001 + i) for i in range(40)] + [(5000, 5000 + i) for i in range(30)]
    edges += [(7, 7), (None, 3), (9, None), edges[0]]
    table = spark.createDataFrame(edges, "x long, y long").repartition(5)
    found = components.connected_components(table, Scratch(spark, "test-components")).collect()
    assert dict(map(tuple, found)) == reachable(edges)
    assert len(found) == len({r[0] for r in found})


def test_no_edges(spark):
    table = spark.createDataFrame([], "x long, y long")
    assert components.connected_components(table, Scratch(spark, "test-components")).count() == 0
