"""What several text operators share: one copy of each text, words, and 64-bit hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The characters between words: space and the control characters from tab to carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

U64 = np.uint64
CODEC = "zstd"
#: What is unpacked at once in a task: so many texts, of so many bytes unless a single one is longer.
PART_TEXTS, PART_BYTES = 500, 4_000_000


def text_key(column: str = "text") -> Column:
    """A 128-bit fingerprint that stands for a text in joins; NULL for a NULL text."""
    return F.unhex(F.md5(column))


def distinct_texts(documents: DataFrame) -> DataFrame:
    """(text_key, n_bytes, packed), one row per different text, dealt by key and kept on disk.

    ``packed`` is the compressed text; ``unpack`` restores it. Copies meet on the map side
    first, so a text that a third of all documents share is shuffled once per task. Joins on
    ``text_key`` leave the texts where they are and move only the other side.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_parts(batch, pc.binary_length(batch.column(1))):
                texts = part.column(1).cast(pa.binary())
                packed = [pa.compress(t.as_buffer(), CODEC, asbytes=True) for t in texts]
                yield pa.RecordBatch.from_arrays([part.column(0), pc.binary_length(texts).cast(pa.int64()),
                                                  pa.array(packed, pa.binary())], ["text_key", "n_bytes", "packed"])

    keyed = documents.where("text is not null").select(text_key().alias("text_key"), "text")
    return (keyed.mapInArrow(pack, "text_key binary, n_bytes long, packed binary")
            .dropDuplicates(["text_key"]).persist(StorageLevel.DISK_ONLY))


def small_parts(batch: pa.RecordBatch, sizes: pa.Array) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices whose texts, of ``sizes`` bytes, fit in memory together with what is made of them."""
    ends = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        fit = int(np.searchsorted(ends, before + PART_BYTES, side="right"))
        stop = min(max(fit, start + 1), start + PART_TEXTS)
        yield batch.slice(start, stop - start)
        start = stop


def unpack(sizes: pa.Array, packed: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of packed texts."""
    return [pa.decompress(p.as_buffer(), n, CODEC, asbytes=True) for n, p in zip(sizes.to_pylist(), packed)]


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finalizer of SplitMix64)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))
