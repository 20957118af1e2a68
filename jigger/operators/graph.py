"""Connected components, and dense integer indexes.

Components are found by contraction. In every round each node picks the
neighbour that comes first in a random order, the picked nodes become the nodes
of the next, smaller graph, and edges inside a picked group disappear. The number
of nodes falls by a constant factor per round whatever the shape of the graph, so
a chain of n members takes on the order of log n rounds. Before each round every
partition replaces its own edges by a spanning forest, found by union-find, so
dense groups shrink before anything is shuffled. Once at most ``TASK_EDGES`` edges
are left, one such pass over all of them ends the search.

Groups that many members share (a recipe, a name) are given as a bipartite graph:
every member is linked to the group's smallest member, so no member pairs are
formed.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jigger.session import save_table, shared_dir


#: Edges that one task may hold.
TASK_EDGES = 200_000


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the edges of one partition by (node, root) edges that connect the same nodes."""
    parent: dict = {}

    def root(x):
        top = x
        while parent.setdefault(top, top) != top:
            top = parent[top]
        while parent[x] != top:
            parent[x], x = top, parent[x]
        return top

    schema = None
    for batch in batches:
        schema = batch.schema
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    nodes = [x for x in parent if root(x) != x]
    for start in range(0, len(nodes), 50_000):
        part = nodes[start:start + 50_000]
        yield pa.RecordBatch.from_arrays([pa.array([root(x) for x in part], schema.field(0).type),
                                          pa.array(part, schema.field(1).type)], schema=schema)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node that has an edge to another node.

    ``edges`` has columns ``a`` and ``b`` of one orderable type (long or string); the
    direction, repeated edges, loops and NULL ends don't matter. ``component`` is the
    smallest node of the component.
    """
    def tidy(pairs: DataFrame) -> DataFrame:
        return save_table(pairs.where("a != b").mapInArrow(_forest, pairs.schema).distinct(), "components")

    pairs = tidy(edges.select("a", "b"))
    steps: list[DataFrame] = []
    order = F.struct(F.xxhash64("y").alias("rank"), F.col("y").alias("label"))
    while left := pairs.count():
        if left <= TASK_EDGES:
            trees = save_table(pairs.coalesce(1).mapInArrow(_forest, pairs.schema), "components")
            steps.append(trees.select(F.col("b").alias("x"), F.col("a").alias("label"))
                         .unionByName(trees.select(F.col("a").alias("x"), F.col("a").alias("label")).distinct()))
            break
        near = (pairs.select(F.col("a").alias("x"), F.col("b").alias("y"))
                .unionByName(pairs.select(F.col("b").alias("x"), F.col("a").alias("y"))))
        near = near.unionByName(near.select("x", F.col("x").alias("y")))
        step = save_table(near.groupBy("x").agg(F.min(order)["label"].alias("label")), "components")
        steps.append(step)
        pairs = tidy(pairs.join(step.select(F.col("x").alias("a"), F.col("label").alias("la")), "a")
                     .join(step.select(F.col("x").alias("b"), F.col("label").alias("lb")), "b")
                     .select(F.col("la").alias("a"), F.col("lb").alias("b")))
    if not steps:
        return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = steps.pop()
    while steps:
        later = found.select(F.col("x").alias("label"), F.col("label").alias("last"))
        found = save_table(steps.pop().join(later, "label", "left")
                           .select("x", F.coalesce("last", "label").alias("label")), "components")
    smallest = save_table(found.groupBy("label").agg(F.min("x").alias("component")), "components")
    return found.join(smallest, "label").select(F.col("x").alias("node"), "component")


def bipartite_components(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Label every member with the smallest member id of its component.

    ``edges`` has columns ``member`` and ``connector``; ``members`` has ``member``
    (every member, including those without edges). Returns ``member`` and
    ``component``.
    """
    edges = save_table(edges.select("member", "connector").dropna().distinct(), "components")
    first = save_table(edges.groupBy("connector").agg(F.min("member").alias("a")), "components")
    links = edges.join(first, "connector").select("a", F.col("member").alias("b"))
    found = save_table(connected_components(links), "components")
    return (members.select("member").distinct()
            .join(found.withColumnRenamed("node", "member"), "member", "left")
            .select("member", F.coalesce("component", "member").alias("component")))


def with_component_size(labels: DataFrame) -> DataFrame:
    """Add the number of members of each component."""
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component")


def dense_index(values: DataFrame, column: str, index: str = "index") -> DataFrame:
    """Map each distinct value of ``column`` to an integer 0..n-1.

    Each partition numbers its rows locally; partition offsets come from a
    table with one row per partition. The mapping is checkpointed so every
    later use sees the same numbers.
    """
    shared_dir(values.sparkSession)
    distinct = values.select(column).dropna().distinct()
    tagged = distinct.select(column, F.spark_partition_id().alias("_p"),
                             F.monotonically_increasing_id().alias("_m")).checkpoint()
    per_part = tagged.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_part.select("_p", (F.coalesce(F.sum("_n").over(
        Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).alias("_off"))
    # One row per partition of the input: bounded by the partition count.
    return (tagged.join(F.broadcast(offsets), "_p")
            .select(column, (F.col("_off") + F.col("_m") - F.shiftleft(F.col("_p").cast("long"), 33))
                    .cast("int").alias(index)))
