"""Connected components against a plain union-find, long chains and hot centres included."""

import random

import pytest

from jigger.operators import graph
from jigger.operators.graph import bipartite_components, connected_components


def brute(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in parent}


@pytest.mark.parametrize("task_edges", [0, 200_000])
def test_chain_star_and_random_graph(spark, monkeypatch, task_edges):
    monkeypatch.setattr(graph, "TASK_EDGES", task_edges)
    rng = random.Random(4)
    chain = [(i, i + 1) for i in range(1000)]
    star = [(5000, 2000 + i) for i in range(500)]
    loose = [(10_000 + rng.randrange(400), 10_000 + rng.randrange(400)) for _ in range(250)]
    edges = [e for e in chain + star + loose if e[0] != e[1]]
    df = spark.createDataFrame(edges + edges[:50] + [(None, 3), (7, 7)], "a long, b long").repartition(8)
    got = [tuple(r) for r in connected_components(df).collect()]
    assert len(got) == len(dict(got))
    assert dict(got) == brute(edges)


def test_string_nodes_and_no_edges(spark):
    df = spark.createDataFrame([("b", "a"), ("b", "c"), ("x", "y")], "a string, b string")
    assert dict(map(tuple, connected_components(df).collect())) == {"a": "a", "b": "a", "c": "a", "x": "x", "y": "x"}
    assert connected_components(df.where("false")).count() == 0


def test_chain_of_members(spark):
    """A chain of 1,000 members is one component."""
    edges = [(i, i) for i in range(1000)] + [(i + 1, i) for i in range(999)]
    members = spark.createDataFrame([(i,) for i in range(1002)], "member long")
    got = dict(map(tuple, bipartite_components(spark.createDataFrame(edges, "member long, connector long"),
                                               members).collect()))
    assert got == {i: 0 if i < 1000 else i for i in range(1002)}
