"""Compress vectors to one byte per part, with codebooks learnt by Lloyd's method.

A vector is cut into equal parts, and each part is replaced by the number of the nearest
entry of its codebook. Learning alternates between assigning parts to entries and moving
each entry to the mean of its parts. After the first assignment most entries hardly move, so
every part keeps its distance to its entry:

- if that entry stayed where it was, the stored distance still holds, and only entries that
  moved can be nearer;
- if it moved, the part is compared with all entries again.

Numbers are integers throughout, so results don't depend on the order of rows or sums. Only
codebooks and the sums behind them pass through the driver; their size is fixed by the
number of entries and dimensions, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jigger.llm.vector_search import integer_vector
from jigger.session import save_table

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
#: Vectors that are compared with a codebook at once.
_ROWS = 1024


def assign(vectors: np.ndarray, codebooks: np.ndarray, moved: np.ndarray, code: np.ndarray,
           distance: np.ndarray) -> None:
    """Update ``code`` and ``distance`` (vectors x parts) to the nearest entry of each part.

    ``vectors`` are (vectors x parts x width), ``codebooks`` (parts x entries x width) and
    ``moved`` tells which entries changed since the last call. Ties go to the lower index.
    """
    for part, book in enumerate(codebooks):
        values, own, best = vectors[:, part], code[:, part], distance[:, part]
        stale = moved[part][own]
        for rows, entries in ((np.flatnonzero(stale), np.arange(len(book))),
                              (np.flatnonzero(~stale), np.flatnonzero(moved[part]))):
            if not len(rows) or not len(entries):
                continue
            squares = ((values[rows, None] - book[entries]) ** 2).sum(axis=2)
            nearest = squares.argmin(axis=1)
            found, name = squares[np.arange(len(rows)), nearest], entries[nearest]
            better = stale[rows] | (found < best[rows]) | ((found == best[rows]) & (name < own[rows]))
            own[rows[better]], best[rows[better]] = name[better], found[better]


def _matrix(column: pa.Array, parts: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), parts, -1)


def _assigned(state: DataFrame, codebooks: np.ndarray, moved: np.ndarray) -> DataFrame:
    shared = state.sparkSession.sparkContext.broadcast((codebooks, moved))  # entries x dimensions numbers

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books, changed = shared.value
        for batch in batches:
            for rows in (batch.slice(i, _ROWS) for i in range(0, batch.num_rows, _ROWS)):
                code = np.frombuffer(b"".join(rows.column("code").to_pylist()), np.uint8).reshape(len(rows), -1).astype(np.int64)
                distance = _matrix(rows.column("distance"), len(books))[:, :, 0].copy()
                assign(_matrix(rows.column("vector"), len(books)), books, changed, code, distance)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[:3], pa.array([c.tobytes() for c in code.astype(np.uint8)], pa.binary()),
                     pa.array(list(distance), pa.list_(pa.int64()))], rows.schema.names)

    return save_table(state.mapInArrow(run, state.schema), "codes")


def _means(state: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with each entry that has parts moved to their mean, rounded down."""
    parts, entries, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            if batch.num_rows:
                code = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(len(batch), parts)
                slot = (code + np.arange(parts) * entries).ravel()
                np.add.at(total, slot, _matrix(batch.column("vector"), parts).reshape(-1, width))
                count += np.bincount(slot, minlength=parts * entries)
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(used, width)), pa.array(np.tile(np.arange(width), len(used))),
             pa.array(total[used].ravel()), pa.array(np.repeat(count[used], width))], ["slot", "place", "total", "n"])

    sums = state.mapInArrow(run, "slot long, place long, total long, n long").groupBy("slot", "place").agg(
        F.sum("total").alias("total"), F.sum("n").alias("n"))
    moved = codebooks.copy()
    for row in sums.collect():  # at most one row per entry and dimension
        moved[row.slot // entries, row.slot % entries, row.place] = row.total // row.n
    return moved


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
             scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, label, code, error) of every usable vector, and the codebooks (parts x entries x width).

    Components count as floor(``scale`` x component). ``code`` has one byte per part and
    ``error`` is the squared distance between the vector and its entries. Codebooks start as
    the parts of the vectors with the smallest ids; with fewer than ``entries`` vectors they
    are that much shorter. Vectors are left out if they are NULL or empty, hold a NULL or
    non-finite component, or differ in length from the one with the smallest id. Repeated
    rows are coded each; NULL ids come first. Without usable vectors the table is empty.
    Other columns are ignored, and a missing ``label`` is NULL. ``parts`` must divide the length.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code byte tells 1 to 256 entries apart")
    label = F.col("label") if "label" in vectors.columns else F.lit(None).cast("int")
    state = (vectors.select("vec_id", label.alias("label"), integer_vector(scale=scale).alias("vector"))
             .where(F.size("vector") > 0))
    first = state.orderBy("vec_id", "vector").limit(entries).collect()
    size = len(first[0].vector) if first else parts
    if size % parts:
        raise ValueError(f"{parts} equal parts need a length that is a multiple of {parts}, not {size}")
    first = [r.vector for r in first if len(r.vector) == size]
    codebooks = np.array(first, np.int64).reshape(len(first), parts, size // parts).transpose(1, 0, 2)
    state = state.where(F.size("vector") == size).select(
        "*", F.lit(bytes(parts)).alias("code"), F.array_repeat(F.lit(0).cast("long"), parts).alias("distance"))
    if first:
        state = _assigned(state, codebooks, np.ones(codebooks.shape[:2], bool))
        for _ in range(rounds):
            before, codebooks = codebooks, _means(state, codebooks)
            state = _assigned(state, codebooks, (before != codebooks).any(axis=2))
    error = F.aggregate("distance", F.lit(0).cast("long"), lambda total, d: total + d)
    return state.select("vec_id", "label", "code", error.alias("error")), codebooks
