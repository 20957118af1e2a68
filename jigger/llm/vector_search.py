"""Exact nearest vectors by branch and bound over dimension blocks.

Vectors are stored by dimension. For a batch of queries, inner products are summed one
block of dimensions at a time; what the remaining dimensions can still add is at most the
product of the two remaining lengths. Candidates whose sum plus that bound stays below a
query's tenth best score so far are dropped, and the survivors are moved together before
the next block. Sums are of integers, so scores are exact.

Queries and candidates meet in cells of bounded size, every query batch with every batch of
candidates, and each cell returns at most the wanted number of rows per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jigger.session import save_table

#: Candidates and queries that meet in one task, and dimensions summed at a time.
CANDIDATES, QUERIES, DIMENSIONS = 8192, 2048, 16


def integer_vector(column: str = "embedding", scale: int = 1024) -> Column:
    """floor(scale * x) of every component; NULL if the vector is NULL or holds a NULL or non-finite component."""
    values = F.transform(column, lambda x: x.cast("double"))
    sound = ~F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(sound, F.transform(values, lambda x: F.floor(x * scale).cast("long")))


def best_matches(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 k: int) -> Iterator[tuple]:
    """(query id, ids, scores) of each query's ``k`` highest inner products, ties to smaller ids; never its own id."""
    columns = np.ascontiguousarray(vectors.T)
    starts = range(0, len(columns), DIMENSIONS)
    rest = np.array([np.sqrt((columns[s + DIMENSIONS:].astype(np.float64) ** 2).sum(axis=0)) for s in starts])
    longest = np.argsort(-(columns.astype(np.float64) ** 2).sum(axis=0))[:4 * k]
    for name, query in zip(query_ids, queries):
        left = np.flatnonzero(ids != name)
        if not len(left):
            continue
        sums = np.zeros(len(left), np.int64)
        seeds = longest[ids[longest] != name]
        floor = -np.inf
        if len(seeds) >= k:
            floor = np.partition(vectors[seeds] @ query, -k)[-k]
        for turn, start in enumerate(starts):
            part = query[start:start + DIMENSIONS]
            sums += part @ columns[start:start + DIMENSIONS, left]
            ahead = np.sqrt((query[start + DIMENSIONS:].astype(np.float64) ** 2).sum())
            slack = ahead * rest[turn, left] * (1 + 1e-9)
            if len(left) > k:
                floor = max(floor, np.partition(sums - slack, -k)[-k])
            keep = sums + slack >= floor
            left, sums = left[keep], sums[keep]
        order = np.lexsort((ids[left], -sums))[:k]
        yield name, ids[left[order]], sums[order]


def top_matches(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score) for (vec_id, vector) with integer vectors.

    Every row that meets ``is_query`` is compared with all rows of other ids. Rows with a
    NULL id or vector take no part; of rows that share an id the one with the smallest
    vector counts. Vectors of different lengths are never compared. With ``k`` or fewer
    other rows all are returned; an empty table gives an empty result.
    """
    rows = save_table(vectors.where("vec_id is not null and vector is not null").groupBy("vec_id")
                      .agg(F.min("vector").alias("vector")).withColumn("width", F.size("vector")), "search")
    asked = save_table(rows.where(is_query), "search")
    shares = max(1, -(-rows.count() // CANDIDATES))
    batches = max(1, -(-asked.count() // QUERIES))
    spread = F.xxhash64("vec_id")
    cell = ["width", "share", "batch"]
    stored = rows.withColumn("share", F.pmod(spread, F.lit(shares))).withColumn(
        "batch", F.explode(F.sequence(F.lit(0), F.lit(batches - 1))))
    asking = asked.withColumn("batch", F.pmod(spread, F.lit(batches)).cast("int")).withColumn(
        "share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long"))))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right) and len(right["vector"].iloc[0]):
            found = [pd.DataFrame({"query_id": q, "vec_id": i, "score": s}) for q, i, s in best_matches(
                left["vec_id"].to_numpy(), np.stack(left["vector"]), right["vec_id"].to_numpy(),
                np.stack(right["vector"]), k)]
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    found = asking.groupBy(*cell).cogroup(stored.groupBy(*cell)).applyInPandas(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
