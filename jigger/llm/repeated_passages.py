"""Passages of at least ``SPAN`` bytes that occur more than once, by refining buckets of text positions.

A suffix array would order every position of the corpus. Only one question matters
here: does the ``SPAN``-byte string that starts at a position start anywhere else?
Positions therefore go into buckets by a short string first, and buckets that still
hold several different strings are split by longer ones; what one level settles is
never looked at again.

1. Every position points to its anchor, the least of the ``GRAM``-byte strings inside
   its own ``SPAN`` bytes. Equal spans have equal anchors. An anchor that occurs once
   settles all positions that point to it.
2. Positions of one anchor form blocks of neighbours. The bytes that all spans of a block
   share are its core, the bytes they cover together its hull. A core that occurs once
   settles the block as unique; a repeated core with a single hull settles it as repeated.
3. What is left, the edges of repeated passages, is cut into smaller blocks, down to
   single positions, whose core and hull are the span itself.

Texts stay where they are on the executors' disks; only keys are shuffled, and they are
counted on the map side first, so a passage that a third of all documents hold is no
burden to one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jigger.llm.texts import U64, distinct_texts, mix64, text_key, unpack
from jigger.session import save_table

SPAN, GRAM = 200, 32
#: Positions in a block, level by level.
BLOCKS = (32, 4, 1)
#: Positions of one text that are worked on at once.
CHUNK = 1 << 20
_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


class _Roll:
    """Hashes of any substring of a piece of text, from running sums of powers."""

    powers: dict = {}

    def __init__(self, piece: np.ndarray, base: int = 0):
        if base not in self.powers:
            up, down = np.ones(CHUNK + 2 * SPAN, U64), np.ones(CHUNK + 2 * SPAN, U64)
            up[1:], down[1:] = U64(_BASES[base]), U64(pow(_BASES[base], -1, 2**64))
            self.powers[base] = np.multiply.accumulate(up), np.multiply.accumulate(down)
        up, self.down = self.powers[base]
        self.sums = np.zeros(len(piece) + 1, U64)
        np.cumsum((piece.astype(U64) + U64(1)) * up[:len(piece)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix64((self.sums[end] - self.sums[start]) * self.down[start] + (end - start).astype(U64))


def _pieces(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """Pieces of a text such that every span lies in exactly one; nothing for shorter texts."""
    data = np.frombuffer(text, np.uint8)
    for at in range(0, len(data) - SPAN + 1, CHUNK):
        yield at, data[at:at + CHUNK + SPAN - 1]


def _anchors(piece: np.ndarray, roll: _Roll) -> tuple[np.ndarray, np.ndarray]:
    """For each start of a span: the position of its anchor, and the hashes of all grams."""
    at = np.arange(len(piece) - GRAM + 1)
    grams = roll(at, at + GRAM)
    least = (grams & ~U64(0x1FFFFF)) | at.astype(U64)  # the leftmost wins among equal grams
    width, have = SPAN - GRAM + 1, 1
    while 2 * have <= width:
        least = np.minimum(least[:-have], least[have:])
        have *= 2
    rest = width - have
    least = np.minimum(least[:len(least) - rest], least[rest:])
    return (least & U64(0x1FFFFF)).astype(np.int64), grams


def _lists(column: pa.Array) -> list[list[np.ndarray]]:
    """The lists of a column as arrays, one per field; a NULL list is empty."""
    values, ends = column.values, column.offsets.to_numpy()
    fields = ([values.field(i).to_numpy() for i in range(values.type.num_fields)] if pa.types.is_struct(values.type)
              else [values.to_numpy()])
    return [[f[a:b] for f in fields] for a, b in zip(ends[:-1], ends[1:])]


def _each(step: Callable, names: list[str], types: list[pa.DataType]) -> Callable:
    """An Arrow function that runs ``step(text, extra)`` for every row and returns its columns with the text's key."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 200) for i in range(0, batch.num_rows, 200)):
                keys, texts = part.column(0).to_pylist(), unpack(part.column(1), part.column(2))
                extra = _lists(part.column(3)) if part.num_columns > 3 else [None] * len(keys)
                made = [(k, *columns) for k, t, x in zip(keys, texts, extra) for columns in step(t, x)]
                if made:
                    counts = [len(m[1]) for m in made]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(np.array([m[0] for m in made], object), counts), pa.binary())]
                        + [pa.array(np.concatenate([m[i + 1] for m in made]), t) for i, t in enumerate(types)],
                        ["text_key", *names])
    return run


def _grams(text: bytes, _) -> Iterator[tuple]:
    for _at, piece in _pieces(text):
        near, grams = _anchors(piece, _Roll(piece))
        keys, counts = np.unique(grams[np.unique(near)], return_counts=True)
        yield keys.view(np.int64), counts


def _blocks(size: int, larger: int | None) -> Callable:
    """Blocks of ``size`` positions: all that point to repeated anchors, or those inside open blocks of ``larger``."""
    def step(text: bytes, extra: list[np.ndarray]) -> Iterator[tuple]:
        alive = np.sort(extra[0].view(U64))
        for at, piece in _pieces(text):
            roll = _Roll(piece)
            near, grams = _anchors(piece, roll)
            start = np.arange(len(near))
            if larger is None:
                keep = alive[np.minimum(np.searchsorted(alive, grams[near]), len(alive) - 1)] == grams[near]
            else:
                opened = np.zeros(len(near) + 1, np.int64)
                inside = (extra[0] >= at) & (extra[0] < at + len(near))
                np.add.at(opened, extra[0][inside] - at, 1)
                np.add.at(opened, extra[1][inside] - at + 1, -1)
                keep = np.cumsum(opened[:-1]) > 0
            start, near = start[keep], near[keep]
            if not len(start):
                continue
            block = (near - start) // size
            first = np.flatnonzero(np.r_[True, (near[1:] != near[:-1]) | (block[1:] != block[:-1])])
            last = start[np.r_[first[1:], len(near)] - 1]
            anchor, block, first = near[first], block[first], start[first]
            inner = anchor - block * size
            core = mix64(roll(inner, inner - size + 1 + SPAN) ^ (grams[anchor] + block.astype(U64)))
            hull = _Roll(piece, 1)(first, last + SPAN) + (inner - first).astype(U64)
            yield core.view(np.int64), hull.view(np.int64), first + at, last + at
    return step


def _merge(text: bytes, ranges: list[np.ndarray]) -> tuple[bytes, list[dict]]:
    """The bytes outside all repeated spans, and the maximal removed runs."""
    if not len(ranges[0]):
        return text, []
    order = np.argsort(ranges[0], kind="stable")
    first, ends = ranges[0][order], np.maximum.accumulate(ranges[1][order] + SPAN)
    opens = np.flatnonzero(np.r_[True, first[1:] > ends[:-1]])
    starts, ends = first[opens].tolist(), ends[np.r_[opens[1:], len(first)] - 1].tolist()
    kept = b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)]))
    return kept, [{"start": a, "end": b} for a, b in zip(starts, ends)]


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """(text_key, n_bytes, kept, removed), one row per different text of ``documents``.

    ``removed`` lists the maximal runs of UTF-8 bytes covered by a 200-byte string that
    also starts elsewhere, in the same text or in any other document (copies included);
    ``kept`` holds the other bytes. Texts under 200 bytes, empty ones too, stay whole;
    NULL texts have no row. Join on ``texts.text_key`` to return to documents.
    """
    copied = save_table(documents.where("text is not null").groupBy(text_key().alias("text_key"))
                        .agg((F.count(F.lit(1)) > 1).alias("copied")).where("copied"), "passages")
    texts = distinct_texts(documents)
    grams = save_table(texts.mapInArrow(_each(_grams, ["gram", "n"], [pa.int64(), pa.int64()]),
                                        "text_key binary, gram long, n long"), "passages")
    again = save_table(grams.groupBy("gram").agg(F.sum("n").alias("n")).where("n > 1").select("gram"), "passages")
    # What the next level looks at: anchors that repeat, then blocks that are still open.
    left, value = grams.select("text_key", "gram").join(again, "gram"), F.col("gram")
    found, larger = [], None
    for size in BLOCKS:
        lists = left.groupBy("text_key").agg(F.collect_list(value).alias("extra"))
        blocks = save_table(texts.join(lists, "text_key").mapInArrow(
            _each(_blocks(size, larger), ["core", "hull", "first", "last"], [pa.int64()] * 4),
            "text_key binary, core long, hull long, first long, last long"), "passages")
        cores = save_table(blocks.groupBy("core").agg(F.count(F.lit(1)).alias("n"), F.min("hull").alias("low"),
                                                      F.max("hull").alias("high"))
                           .where("n > 1").select("core", (F.col("low") == F.col("high")).alias("settled")), "passages")
        blocks = save_table(blocks.select("text_key", "core", "first", "last").join(cores, "core").drop("core"),
                            "passages")
        found.append(blocks.where("settled").drop("settled"))
        left, value, larger = blocks.where("not settled"), F.struct("first", "last"), size
    whole = (texts.join(copied.select("text_key"), "text_key").where(F.col("n_bytes") >= SPAN)
             .select("text_key", F.lit(0).cast("long").alias("first"), (F.col("n_bytes") - SPAN).alias("last")))
    for part in found:
        whole = whole.unionByName(part)
    ranges = whole.groupBy("text_key").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        removed = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for part in (batch.slice(i, 200) for i in range(0, batch.num_rows, 200)):
                data = unpack(part.column(1), part.column(2))
                made = [_merge(t, r) for t, r in zip(data, _lists(part.column(3)))]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(t) for t in data], pa.int64()),
                     pa.array([m[0] for m in made], pa.binary()), pa.array([m[1] for m in made], removed)],
                    ["text_key", "n_bytes", "kept", "removed"])

    return texts.join(ranges, "text_key", "left").mapInArrow(
        cut, "text_key binary, n_bytes long, kept binary, removed array<struct<start long, end long>>")
