"""Near-duplicate documents by SuperMinHash, banding, exact checks and union-find grouping.

A document is the set of its runs of ``words`` lower-cased words. Every element of a
set draws one random permutation of the signature's slots and offers slot number j of
that permutation a rank between j and j + 1; a slot keeps the least rank. Because the
ranks of one element are spread over the slots, estimates vary less than with
independent hashes, and a set is done as soon as all its slots hold a rank below the
current step: long texts stop after one or two steps.

Signatures are cut into bands. Sets that share a band are compared in rounds: each
shared band names one member its leader, the others are checked against it on their
full sets, and linked sets become one component. Bands whose members all lie in one
component are finished, so a group of a million near copies costs about one check per
copy. What still spans several components after ``LEADER_ROUNDS`` rounds is compared in
full, across components only, so no link is lost to the grouping. There, a bitmap that holds
the parity of a set's elements per bit rules out most pairs before any text is read: every
bit in which two bitmaps differ stands for an element that only one of the sets has.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jigger.llm.texts import U64, distinct_texts, mix64, small_parts, text_key, unpack
from jigger.operators.graph import connected_components
from jigger.session import save_table

BANDS, ROWS = 20, 5
LEADER_ROUNDS = 3
#: 64-bit words of a parity bitmap.
PARITY_WORDS = 16
#: Elements whose permutations are held in memory at once.
CHUNK = 50_000


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """The sorted distinct hashes of a text's runs of ``words`` words; with fewer words, of all of them as one."""
    found = text.lower().split()
    if not found:
        return np.empty(0, U64)
    digest = xxhash.xxh3_64_intdigest
    hashes = np.fromiter((digest(w) for w in found), U64, len(found))
    size = min(words, len(hashes))
    out = np.full(len(hashes) - size + 1, U64(size))
    for i in range(size):
        out = mix64(out + hashes[i:len(hashes) - size + 1 + i])
    return np.unique(out)


def superminhash(sets: list[np.ndarray], slots: int) -> np.ndarray:
    """One row of ``slots`` ranks per non-empty set."""
    ranks = np.full((len(sets), slots), np.iinfo(U64).max, U64)
    start = 0
    while start < len(sets):
        end, size = start, 0
        while end < len(sets) and (end == start or size + len(sets[end]) <= CHUNK):
            size += len(sets[end])
            end += 1
        _fill(ranks[start:end], sets[start:end], slots)
        start = end
    return ranks


def _fill(ranks: np.ndarray, sets: list[np.ndarray], slots: int) -> None:
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    element = np.concatenate(sets)
    flat = ranks.reshape(-1)
    order = None  # each element's permutation, built for sets that need a second step
    for j in range(slots):
        draw = mix64(element + U64((j + 1) * 0x9E3779B97F4A7C15 % 2**64))
        pick = j + (((draw & U64(0xFFFFFFFF)) * U64(slots - j)) >> U64(32)).astype(np.int64)
        rows = np.arange(len(element))
        slot = pick if order is None else order[rows, pick].astype(np.int64)
        np.minimum.at(flat, owner * slots + slot, (U64(j) << U64(32)) | (draw >> U64(32)))
        open_sets = ranks.max(axis=1) >= (U64(j + 1) << U64(32))
        if j + 1 == slots or not open_sets.any():
            return
        left = open_sets[owner]
        if order is None:
            order = np.tile(np.arange(slots, dtype=np.uint16), (int(left.sum()), 1))
        else:
            order = order[left]
        owner, element, pick = owner[left], element[left], pick[left]
        order[np.arange(len(element)), pick] = order[:, j]


def band_keys(ranks: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per band; equal keys mean equal ranks in all rows of the band."""
    rows = ranks.shape[1] // bands
    keys = np.tile(np.arange(bands, dtype=U64), (len(ranks), 1))
    for i in range(rows):
        keys = mix64(keys * U64(0x9E3779B97F4A7C15) + ranks[:, i::rows][:, :bands])
    return keys


def parity_bitmap(elements: np.ndarray) -> np.ndarray:
    """A bitmap in which each element flips one bit."""
    flips = np.bincount((elements % U64(64 * PARITY_WORDS)).astype(np.int64), minlength=64 * PARITY_WORDS)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.int64)


def _may_link(percent: int) -> Column:
    """False where the bitmaps ``parity`` and ``other_parity`` differ in more bits than linked sets of these sizes can."""
    apart = reduce(add, (F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("other_parity")[i])) for i in range(PARITY_WORDS)))
    return apart * (100 + percent) <= (F.col("n_shingles") + F.col("m")) * (100 - percent)


def _signatures(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_parts(batch, batch.column("n_bytes")):
                sets = [shingle_set(t, words) for t in unpack(part.column("n_bytes"), part.column("packed"))]
                full = [i for i, s in enumerate(sets) if len(s)]
                keys: list = [None] * len(sets)
                if full:
                    for i, row in zip(full, band_keys(superminhash([sets[i] for i in full], BANDS * ROWS), BANDS)):
                        keys[i] = row.view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("text_key"), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(keys, pa.list_(pa.int64())),
                     pa.array([parity_bitmap(s) for s in sets], pa.list_(pa.int64()))],
                    ["text_key", "n_shingles", "bands", "parity"])
    return run


def _with_sets(frame: DataFrame, words: int) -> DataFrame:
    """Replace the text of (key, other, n_bytes, packed) by its shingle set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_parts(batch, batch.column("n_bytes")):
                sets = [shingle_set(t, words).view(np.int64) for t in unpack(part.column(2), part.column(3))]
                ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets)))],
                    ["key", "other", "shingles"])
    return frame.mapInArrow(run, "key binary, other binary, shingles array<long>")


def _linked(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (key, other) whose full sets share at least ``percent`` of their union."""
    others = pairs.select(F.col("other").alias("text_key")).distinct()
    leaders = save_table(_with_sets(texts.join(others, "text_key").select("text_key", "text_key", "n_bytes", "packed"), words)
                         .select("other", F.col("shingles").alias("theirs")), "near-duplicates")
    members = _with_sets(texts.join(pairs.withColumnRenamed("key", "text_key"), "text_key")
                         .select("text_key", "other", "n_bytes", "packed"), words)

    # Compared by Spark itself: batches of pairs of sets would fill a Python worker's memory.
    both = F.size(F.array_intersect("shingles", "theirs")).cast("long")
    alike = both * (100 + percent) >= (F.size("shingles").cast("long") + F.size("theirs")) * percent
    return (members.join(leaders, "other").where(alike)
            .select(F.col("key").alias("a"), F.col("other").alias("b")))


def group_near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, text_key, n_shingles, component_id, kept), one row per document.

    Documents are linked when 100 * shared runs >= ``percent`` * all runs; a component is
    everything reachable by links, named by its smallest ``doc_id``; ``kept`` marks that
    document. A NULL text or one without words has no runs, links with nothing and is
    its own component. Rows with a NULL id are grouped like others but never name a
    component; alone they have a NULL component and are kept. Of repeated rows with the
    smallest id, all are marked kept. Other columns of ``documents`` are ignored. An
    empty table gives an empty result.
    """
    documents = documents.select("doc_id", "text")
    texts = distinct_texts(documents)
    signed = save_table(texts.mapInArrow(
        _signatures(words), "text_key binary, n_shingles long, bands array<long>, parity array<long>"), "near-duplicates")
    members = signed.select(F.explode("bands").alias("band"), F.col("text_key").alias("key"), "n_shingles")
    shared = save_table(members.groupBy("band").agg(F.min("key").alias("low"), F.max("key").alias("high"))
                        .where("low < high").select("band"), "near-duplicates")
    members = save_table(members.join(shared, "band"), "near-duplicates").withColumn("component", F.col("key"))
    edges = tried = None
    for turn in range(LEADER_ROUNDS + 1):
        spans = save_table(members.groupBy("band").agg(
            F.min("component").alias("low"), F.max("component").alias("high"),
            F.min(F.struct(F.xxhash64(F.lit(turn), "key").alias("rank"), "key", "component", "n_shingles"))
            .alias("first")).where("low < high"), "near-duplicates")
        if spans.isEmpty():
            break
        if turn < LEADER_ROUNDS:
            others = spans.select("band", F.col("first.key").alias("other"), F.col("first.component").alias("oc"),
                                  F.col("first.n_shingles").alias("m"), F.col("first.rank").alias("rank"))
        else:
            members = save_table(members.join(spans.select("band"), "band").join(
                signed.select(F.col("text_key").alias("key"), "parity"), "key"), "near-duplicates")
            others = members.select("band", F.col("key").alias("other"), F.col("component").alias("oc"),
                                    F.col("n_shingles").alias("m"), F.col("parity").alias("other_parity"))
        pairs = (members.join(others, "band").where("component != oc")
                 .where(F.least("n_shingles", "m") * 100 >= F.greatest("n_shingles", "m") * percent))
        if turn < LEADER_ROUNDS:
            pairs = pairs.groupBy("key").agg(F.min(F.struct("rank", "other"))["other"].alias("other"))
        else:
            pairs = pairs.where("key < other").where(_may_link(percent)).select("key", "other").distinct()
        if tried is not None:
            pairs = (pairs.join(tried, ["key", "other"], "left_anti")
                     .join(tried.select(F.col("other").alias("key"), F.col("key").alias("other")),
                           ["key", "other"], "left_anti"))
        pairs = save_table(pairs, "near-duplicates")
        tried = pairs if tried is None else tried.unionByName(pairs)
        found = save_table(_linked(pairs, texts, words, percent), "near-duplicates")
        edges = found if edges is None else edges.unionByName(found)
        groups = save_table(connected_components(edges), "near-duplicates")
        members = (members.drop("component").join(groups.withColumnRenamed("node", "key"), "key", "left")
                   .withColumn("component", F.coalesce("component", "key")))
    own = signed.select("text_key", "n_shingles")
    if edges is not None:
        own = own.join(groups.withColumnRenamed("node", "text_key"), "text_key", "left")
    else:
        own = own.withColumn("component", F.lit(None).cast("binary"))
    own = save_table(own.withColumn("component", F.coalesce("component", "text_key")), "near-duplicates")
    placed = save_table(documents.select("doc_id", text_key().alias("text_key")).join(own, "text_key", "left"),
                        "near-duplicates")
    first = save_table(placed.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("first_id")),
                       "near-duplicates")
    return (placed.join(first, "component", "left")
            .select("doc_id", "text_key", F.coalesce("n_shingles", F.lit(0)).alias("n_shingles"),
                    F.when(F.col("n_shingles") > 0, F.col("first_id")).otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull())))
