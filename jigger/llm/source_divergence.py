"""How far the vocabularies of a corpus's sources lie apart, and which terms make the difference.

Most different terms of a corpus are misspellings and noise that occur once or twice. Only
terms in several documents of a language are of interest, and counting all others in full
would be most of the work. So terms are found by their first bytes: documents are counted for
each prefix of eight bytes, prefixes in too few documents are dropped with all terms that start
with them, and the rest are extended to four times the length, until no term goes on.

Tasks learn which prefixes are still open from a bitmap of bounded size. A wrong hit there
costs one count that is then found too low; it never changes the result. All numbers are
integers, so the result doesn't depend on the order of rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jigger.session import save_table

#: Documents of a language that a term must occur in, and terms returned for each source.
MIN_DOCUMENTS, TOP_TERMS = 3, 200
#: Bytes of the first prefixes, and how many times longer those of the next level are.
FIRST, GROWTH = 8, 4
#: Shares are counted in parts of a thousand millions.
UNIT = 1_000_000_000
#: Bitmaps have 16 bits per name, at least 2^16 and at most 2^27 of them (16 MB).
_LEAST_BITS, _MOST_BITS = 16, 27
#: Counts that a task holds before it adds them up or hands them on, and bytes of text that it counts at once.
_HELD, _CHUNK = 500_000, 1_000_000
#: Counts that are named and handed on at once.
_SENT = 20_000
#: Terms whose shares are compared in one task.
_BLOCK = 20_000
#: ASCII letters in lower case and all bytes of other characters; everything else separates terms.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


@dataclass
class Sieve:
    """A bitmap of (language, prefix) names; ``size`` is the length of the prefixes, or None for whole terms."""

    bits: np.ndarray
    size: int | None

    def among(self, langs: pa.ChunkedArray, terms: pa.ChunkedArray) -> pa.Array:
        """For each term, whether its prefix may be among the names."""
        coded = langs.combine_chunks().dictionary_encode()
        start = np.array([zlib.crc32(lang.encode()) for lang in coded.dictionary.to_pylist()], np.int64)[coded.indices.to_numpy()]
        prefixes = terms if self.size is None else pc.binary_slice(terms, 0, self.size)
        place = np.fromiter(map(zlib.crc32, prefixes.to_pylist(), start.tolist()), np.int64, len(terms)) & (len(self.bits) * 64 - 1)
        return pa.array((self.bits[place >> 6] >> (place & 63).astype(np.uint64) & np.uint64(1)).astype(bool))


def sieve(names: DataFrame, size: int | None) -> Sieve:
    """Build the bitmap of (lang, term) ``names`` in Spark; at most 2^21 numbers reach the driver."""
    bits = min(max(int(16 * names.count()).bit_length(), _LEAST_BITS), _MOST_BITS)
    place = F.crc32(F.concat(F.col("lang").cast("binary"), "term")).bitwiseAND(F.lit((1 << bits) - 1))
    words = names.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")).toArrow()
    out = np.zeros(1 << (bits - 6), np.int64)
    out[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return Sieve(out.view(np.uint64), size)


def _letters(texts: pa.Array) -> pa.Array:
    """``texts`` in lower case, with a space for each byte that separates terms."""
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int32)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int32)
    letters = data[int(ends[0]):int(ends[-1])].to_pybytes().translate(_LETTERS) if data else b""
    return pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer(ends - ends[0]), pa.py_buffer(letters)])


def _count(texts: pa.Array, groups: np.ndarray, size: int | None, least: int) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """(group, term, n) for the terms of some texts, each text being of one of the numbered ``groups``.

    With a ``size``, ``n`` counts the texts that hold terms with a prefix of that many bytes,
    or the whole term if it is shorter; terms of fewer than ``least`` bytes are left out.
    Without, ``n`` counts the occurrences of each term.
    """
    split = pc.ascii_split_whitespace(texts)
    coded = split.flatten().dictionary_encode()
    text, code = pc.list_parent_indices(split).to_numpy(), coded.indices.to_numpy().astype(np.int64)
    terms = coded.dictionary.cast(pa.binary())
    wanted = (pc.binary_length(terms).to_numpy() >= least)[code]
    text, code = text[wanted], code[wanted]
    if size:
        coded = pc.binary_slice(terms, 0, size).dictionary_encode()
        terms, code = coded.dictionary, coded.indices.to_numpy().astype(np.int64)[code]
        text, code = np.divmod(np.unique(text * len(terms) + code), max(len(terms), 1))
    found, n = np.unique(groups[text] * len(terms) + code, return_counts=True)
    group, code = np.divmod(found, max(len(terms), 1))
    return group, terms.take(pa.array(code)), n


def _add(tables: list[pa.Table]) -> pa.Table:
    return (pa.concat_tables(tables).group_by(["group", "term"], use_threads=False).aggregate([("n", "sum")])
            .rename_columns(["group", "term", "n"]))


def _name(counts: pa.Table, keys: list[str], groups: list[tuple[str, ...]], known: Sieve | None) -> Iterator[pa.RecordBatch]:
    """``counts`` with the keys of their numbered groups, a few at a time, without terms that ``known`` rules out."""
    columns = [pa.array(column, pa.string()) for column in zip(*groups)]
    for start in range(0, len(counts), _SENT):
        part = counts.slice(start, _SENT).combine_chunks()
        own = part.column("group").combine_chunks()
        part = pa.table([*[c.take(own) for c in columns], part.column("term"), part.column("n")], [*keys, "term", "n"])
        if known is not None:
            part = part.filter(known.among(part.column("lang"), part.column("term")))
        yield from part.combine_chunks().to_batches()


def count_batches(batches: Iterator[pa.RecordBatch], keys: list[str], size: int | None, known: Sieve | None) -> Iterator[pa.RecordBatch]:
    """(*keys, term, n) for batches of (*keys, text). Until they are handed on, counts hold a number for their
    keys, and texts are prepared in small parts, so a task needs little memory besides its counts."""
    least = known.size if size and known is not None else 1
    held: list[pa.Table] = []
    numbers: dict[tuple[str, ...], int] = {}
    for batch in batches:
        rows = zip(*[c.to_pylist() for c in batch.columns[:len(keys)]])
        groups = np.array([numbers.setdefault(row, len(numbers)) for row in rows], np.int64)
        texts = batch.column(len(keys))
        ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(ends // _CHUNK)) + 1).tolist(), len(texts)]
        for a, b in zip(cuts, cuts[1:]):
            own, terms, n = _count(_letters(texts.slice(a, b - a)), groups[a:b], size, least)
            held.append(pa.table({"group": own.astype(np.int32), "term": terms, "n": n}))
        if sum(map(len, held)) > _HELD:
            held = [_add(held)]
            if len(held[0]) > _HELD // 2:
                yield from _name(held.pop(), keys, list(numbers), known)
    if held:
        yield from _name(_add(held), keys, list(numbers), known)


def _tally(documents: DataFrame, keys: list[str], size: int | None, known: Sieve | None) -> DataFrame:
    """(*keys, term, n): the counts of ``_count`` for each task's documents, still to be added up."""
    shared = documents.sparkSession.sparkContext.broadcast(known)
    fields = ", ".join(f"{k} string" for k in keys)
    return documents.select(*keys, "text").mapInArrow(
        lambda batches: count_batches(batches, keys, size, shared.value), f"{fields}, term binary, n long")


def _added_up(tally: DataFrame, *keys: str) -> DataFrame:
    """The sum of ``n`` for each key. Tasks have added up their own counts, so rows go straight to where their
    term is put together; adding up once more before the shuffle would only cost time."""
    return tally.repartition("lang", "term").groupBy(*keys).agg(F.sum("n").alias("n"))


def frequent_terms(documents: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(lang, term) of the terms in at least ``min_documents`` documents of a language, by prefix refinement."""
    size, known, complete = FIRST, None, None
    while True:
        level = save_table(_added_up(_tally(documents, ["lang"], size, known), "lang", "term")
                           .where(F.col("n") >= min_documents).select("lang", "term"), "terms")
        done = level.where(F.octet_length("term") < size)
        complete = done if complete is None else complete.unionByName(done)
        still_open = level.where(F.octet_length("term") == size)
        if still_open.isEmpty():
            return complete
        known = sieve(still_open, size)
        size *= GROWTH


def shares(counts: np.ndarray, total: np.ndarray, n_terms: int) -> np.ndarray:
    """1 + floor(UNIT * (count + 1) / (total + n_terms)), exact for totals up to 9 * 10^15."""
    whole = total + n_terms
    out, rest = np.divmod(counts + 1, whole)
    for _ in range(3):  # three digits at a time, as the whole product may not fit 64 bits
        digit, rest = np.divmod(rest * 1000, whole)
        out = out * 1000 + digit
    return out + 1


def _excess(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


_SCORED = "lang string, source string, part string, item binary, value long"


def _compare(terms: pa.Table, sources: pa.Table) -> pa.Table:
    """Scores from one block of a language's terms: summed for each pair of sources, and one for each term that a
    source uses more than its language does."""
    names = sources.column("source").to_pylist()
    lang, n_terms = sources.column("lang")[0].as_py(), sources.column("n_terms")[0].as_py()
    totals = sources.column("total").to_numpy()
    pairs = np.zeros((len(names), len(names)), np.int64)
    out: list[tuple] = []
    coded = terms.column("term").combine_chunks().dictionary_encode()
    code = coded.indices.to_numpy()
    order = np.argsort(code, kind="stable")
    code, n = code[order], terms.column("n").to_numpy()[order]
    column = pc.index_in(terms.column("source"), pa.array(names, pa.string())).to_numpy()[order]
    step = max(1, 2_000_000 // len(names))
    for start in range(0, len(coded.dictionary), step):
        part = coded.dictionary.slice(start, step)
        own = slice(*np.searchsorted(code, (start, start + step)))
        counts = np.zeros((len(part), len(names)), np.int64)
        counts[code[own] - start, column[own]] = n[own]
        p = shares(counts, totals, n_terms)
        q = shares(counts.sum(axis=1), totals.sum(), n_terms)
        for i in range(len(names)):
            pairs[i] += _excess(p[:, i:i + 1], p).sum(axis=0)
        more = np.argwhere((counts > 0) & (p > q[:, None]))
        values = _excess(p, q[:, None])[more[:, 0], more[:, 1]]
        items = part.to_pylist()
        out += [(names[s], "term", items[t], v) for (t, s), v in zip(more.tolist(), values.tolist())]
    out += [(a, "pair", b.encode(), int(pairs[i, j])) for i, a in enumerate(names) for j, b in enumerate(names) if i != j]
    source, kind, item, value = zip(*out) if out else ((), (), (), ())
    return pa.table({"lang": pa.array([lang] * len(out), pa.string()), "source": pa.array(source, pa.string()),
                     "part": pa.array(kind, pa.string()), "item": pa.array(item, pa.binary()),
                     "value": pa.array(value, pa.int64())})


def _ranked() -> Column:
    return F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))


def audit(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source apart from others of its language.

    Rows of part ``pair`` say how far the source's use of terms lies from each other source's
    (a chi-square distance in integers), rows of part ``term`` name the ``top`` terms that it
    uses more than its language as a whole. Terms are runs of letters, ASCII ones in lower
    case; only those in at least ``min_documents`` documents of the language count. NULL
    texts, languages and sources are read as empty strings. Sources without such terms are
    compared like others; in a language without any, all pairs are at 0. Repeated rows count
    each; other columns are ignored; an empty table gives no rows. The result has a row for
    every ordered pair of sources of a language, so sources should be few, not single pages.
    """
    documents = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kept = save_table(frequent_terms(documents, min_documents), "terms")
    counted = save_table(_added_up(_tally(documents, ["lang", "source"], None, sieve(kept, None)), "lang", "term", "source")
                         .join(kept, ["lang", "term"], "left_semi"), "terms")

    used = counted.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    n_terms = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms"))
    groups = save_table(documents.select("lang", "source").distinct().join(used, ["lang", "source"], "left")
                        .join(n_terms, "lang", "left").fillna(0, ["total", "n_terms"]), "terms")
    blocks = F.greatest(F.ceil(F.col("n_terms") / _BLOCK), F.lit(1)).cast("int")
    sized = n_terms.select("lang", blocks.alias("blocks"))
    dealt = counted.join(sized, "lang").withColumn("block", F.pmod(F.xxhash64("term"), "blocks").cast("int")).drop("blocks")
    facing = groups.where("n_terms > 0").withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1)))
    scored = save_table(dealt.groupBy("lang", "block").cogroup(facing.groupBy("lang", "block"))
                        .applyInArrow(_compare, _SCORED), "terms")

    bare = groups.where("n_terms = 0").select("lang", "source")
    apart = bare.join(bare.withColumnRenamed("source", "other"), "lang").where("source != other").select(
        "lang", "source", F.lit("pair").alias("part"), F.col("other").cast("binary").alias("item"), F.lit(0).cast("long").alias("value"))
    pairs = (scored.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
             .unionByName(apart))
    terms = scored.where("part = 'term'")
    ranked = pairs.withColumn("rank", _ranked()).unionByName(
        terms.withColumn("rank", _ranked()).where(F.col("rank") <= top))
    return ranked.withColumn("item", F.col("item").cast("string"))
