"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction; a vector passes it when their inner product exceeds a bound.
Similar vectors pass the same filters far more often than others, so only vectors that
share a filter are compared. The directions form a product code: the rotated space is cut
into ``PARTS`` blocks with a few random directions each, and every combination of one per
block is a filter. A vector needs its products with the few block directions only; those
combinations that can exceed the bound are then listed without looking at the others.

Vectors within half the linking angle of one centre are all linked with each other. Every
vector joins the cell of the first such centre among its filters' smallest members, so
links inside a group of copies are counted, never listed; only vectors of different cells
whose centres are close enough are compared pair by pair.

Most vectors that share a filter are far apart all the same. So each passes its filters with
a sketch, the signs of its products with ``SIGNS`` random directions: two vectors differ in
as large a share of the signs as their angle is of a half turn. Only pairs whose sketches
allow for a link fetch the vectors themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jigger.operators.graph import connected_components
from jigger.session import save_table

PARTS = 3
#: Filters that a vector passes on average, and the vectors that pass one filter.
PASSED, SHARED = 16, 12
SIGNS = 128


def dot(a: str, b: str) -> Column:
    """Inner product of two array columns in double precision."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)


def unit_vectors(vectors: DataFrame, column: str = "embedding") -> Column:
    """The vector scaled to length 1; NULL if it is NULL, zero or holds a NULL or non-finite component."""
    values = F.transform(column, lambda x: x.cast("double"))
    sound = ~F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    length = F.sqrt(F.aggregate(values, F.lit(0.0), lambda s, x: s + x * x))
    return F.when(sound & (length > 0), F.transform(values, lambda x: x / length))


def close_sketches(a: str, b: str, angle: float) -> Column:
    """Whether two sketches differ no more than those of vectors within ``angle``; one such pair in 100,000 does."""
    share = min(1.0, angle / np.pi)
    most = SIGNS * share + 4.3 * np.sqrt(SIGNS * share * (1 - share))
    return (F.bit_count(F.col(f"{a}.low").bitwiseXOR(F.col(f"{b}.low")))
            + F.bit_count(F.col(f"{a}.high").bitwiseXOR(F.col(f"{b}.high")))) <= int(np.ceil(most))


class ProductCode:
    """A few directions per block, and the bound that a random vector exceeds for ``PASSED`` filters.

    A vector far from every direction would pass none. So each also passes the filters
    within ``margin`` of its best one, about as far as a linked vector's products stray.
    """

    def __init__(self, width: int, vectors: int, angle: float, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.margin = 1.2 * np.sin(angle) / np.sqrt(width)
        self.turn = np.linalg.qr(rng.standard_normal((width, width)))[0]
        self.blocks = [b for b in np.array_split(np.arange(width), PARTS) if len(b)]
        size = max(4, round((max(vectors, 1) * PASSED / SHARED) ** (1 / len(self.blocks))))
        self.codes = []
        for block in self.blocks:
            code = rng.standard_normal((size, len(block)))
            self.codes.append(code / np.linalg.norm(code, axis=1, keepdims=True) / np.sqrt(len(self.blocks)))
        sample = rng.standard_normal((400, width))
        sample /= np.linalg.norm(sample, axis=1, keepdims=True)
        self.bound = self._bound(self.products(sample), min(0.5, PASSED / size ** len(self.blocks)))
        self.signs = rng.standard_normal((width, SIGNS))

    @staticmethod
    def _bound(products: list[np.ndarray], share: float) -> float:
        """The sum that ``share`` of all combinations exceed, over all rows.

        Only the greatest sums matter, and each is made of a row's greatest partial sums, so no
        more than these are kept at any step: there are more combinations than vectors.
        """
        combinations = int(np.prod([p.shape[1] for p in products], dtype=np.int64))
        above = max(1, round(share * combinations * len(products[0])))
        best = np.empty(0)
        for row in zip(*products):
            sums = np.zeros(1)
            for product in row:
                sums = (sums[:, None] + product).ravel()
                if len(sums) > above:
                    sums = np.partition(sums, -above)[-above:]
            best = np.concatenate([best, sums])
            if len(best) > above:
                best = np.partition(best, -above)[-above:]
        return float(best.min())

    def sketch(self, x: np.ndarray) -> np.ndarray:
        """The signs of each row's products with random directions, as two 64-bit integers."""
        return np.packbits(x @ self.signs > 0, axis=1).view(np.int64)

    def products(self, x: np.ndarray) -> list[np.ndarray]:
        x = x @ self.turn
        return [x[:, block] @ code.T for block, code in zip(self.blocks, self.codes)]

    def decode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(rows, filters): every filter that each row passes."""
        products = self.products(x)
        reach = np.cumsum([p.max(axis=1) for p in products[::-1]], axis=0)[::-1]
        bound = np.minimum(self.bound, reach[0] - self.margin)
        rows, sums, names = np.arange(len(x)), np.zeros(len(x)), np.zeros(len(x), np.int64)
        for i, product in enumerate(products):
            total = sums[:, None] + product[rows]
            rest = reach[i + 1][rows] if i + 1 < len(products) else 0.0
            at, code = np.nonzero(total >= (bound[rows] - rest)[:, None])
            rows, sums, names = rows[at], total[at, code], names[at] * product.shape[1] + code
        return rows, names


def group_near_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """(vec_id, n_links, component_id, kept), one row per row of ``vectors`` (vec_id, embedding).

    Vectors are linked when their cosine is at least ``cosine`` in double precision.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest
    id reachable by links and ``kept`` marks that vector. NULL and zero vectors, and those
    with NULL or non-finite components, link with nothing; neither do vectors of different
    lengths. Repeated rows are separate vectors; rows with a NULL id are linked and
    counted but name no component. An empty table gives an empty result.
    """
    rows = save_table(vectors.select("vec_id", unit_vectors(vectors).alias("unit"))
                      .withColumn("row", F.monotonically_increasing_id()), "vectors")
    sound = rows.where("unit is not null")
    angle = float(np.arccos(cosine))
    edges, cells = None, None
    for width, count in sorted((r.width, r["count"]) for r in sound.groupBy(F.size("unit").alias("width"))
                               .count().collect()):  # one row per vector length
        code = sound.sparkSession.sparkContext.broadcast(ProductCode(width, count, angle))

        def passed(batches: Iterator[pa.RecordBatch], code=code) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                    x = np.array(part.column(1).to_pylist(), np.float64)
                    at, names = code.value.decode(x)
                    low, high = code.value.sketch(x)[at].T
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0).take(pa.array(at)), pa.array(low), pa.array(high), pa.array(names)],
                        ["row", "low", "high", "filter"])

        own = sound.where(F.size("unit") == width).select("row", "unit")
        passes = save_table(own.mapInArrow(passed, "row long, low long, high long, filter long")
                            .select("filter", F.struct("row", "low", "high").alias("one")), "vectors")
        firsts = passes.groupBy("filter").agg(F.min("one").alias("center"))
        offers = save_table(passes.join(firsts, "filter").where(close_sketches("one", "center", angle / 2))
                            .select("one.row", "center").distinct(), "vectors")
        near = (offers.join(own, "row").join(own.toDF("c", "middle"), F.col("center.row") == F.col("c"))
                .where(dot("unit", "middle") >= float(np.cos(angle / 2)) + 1e-9)
                .groupBy("row").agg(F.min("center").alias("center")))
        placed = save_table(passes.select("one.row", "one").distinct().join(near, "row", "left")
                            .select("row", F.coalesce("center", "one").alias("center")), "vectors")
        cell = save_table(own.join(placed, "row").select("row", "unit", F.col("center.row").alias("cell")), "vectors")
        # Cells that share a filter, unless their centres are too far apart for any link.
        seen = save_table(passes.select("filter", "one.row").join(placed, "row").select("filter", "center").distinct(),
                          "vectors")
        reach = min(np.pi, 2 * angle)
        pairs = save_table(seen.toDF("filter", "one").join(seen.toDF("filter", "other"), "filter")
                           .where("one.row < other.row").where(close_sketches("one", "other", reach))
                           .select(F.col("one.row").alias("a"), F.col("other.row").alias("b")).distinct(), "vectors")
        middle = own.toDF("a", "ua")
        pairs = (pairs.join(middle, "a").join(middle.toDF("b", "ub"), "b")
                 .where(dot("ua", "ub") >= float(np.cos(reach)) - 1e-9).select("a", "b"))
        links = (save_table(pairs, "vectors")
                 .join(cell.toDF("row_a", "unit_a", "a"), "a").join(cell.toDF("row_b", "unit_b", "b"), "b")
                 .where(dot("unit_a", "unit_b") >= cosine).select("a", "b", "row_a", "row_b"))
        links = save_table(links, "vectors")
        edges = links if edges is None else edges.unionByName(links)
        cells = cell.select("row", "cell") if cells is None else cells.unionByName(cell.select("row", "cell"))
    if cells is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    groups = save_table(connected_components(edges.select("a", "b").distinct()), "vectors")
    inside = cells.groupBy("cell").agg((F.count(F.lit(1)) - 1).alias("inside"))
    across = (edges.select(F.col("row_a").alias("row")).unionByName(edges.select(F.col("row_b").alias("row")))
              .groupBy("row").agg(F.count(F.lit(1)).alias("across")))
    placed = save_table(
        rows.select("vec_id", "row").join(cells, "row", "left").join(save_table(inside, "vectors"), "cell", "left")
        .join(across, "row", "left").join(groups.toDF("cell", "component"), "cell", "left")
        .select("vec_id", F.coalesce("component", "cell", "row").alias("component"),
                (F.coalesce("inside", F.lit(0)) + F.coalesce("across", F.lit(0))).alias("n_links")), "vectors")
    first = save_table(placed.groupBy("component").agg(F.min("vec_id").alias("component_id")), "vectors")
    return placed.join(first, "component").select(
        "vec_id", "n_links", "component_id",
        F.coalesce(F.col("vec_id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept"))
