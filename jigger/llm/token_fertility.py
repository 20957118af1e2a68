"""Quality rules that read a text through the eyes of public tokenizers.

A vocabulary learnt from ordinary text spells ordinary text in few tokens. Text that needs
more tokens than others of its language, falls back to single bytes or repeats the same few
tokens is junk more often than not. Three measures tell:

- characters per token, by a byte-level vocabulary of many languages;
- the share of characters that a vocabulary with byte fallback lacks and spells in single bytes;
- the entropy of a text's tokens.

What is ordinary differs between languages and between short and long texts, so the bands of
accepted values come from the corpus: for each language (or script, where the language is not
known) and each doubling of the length, the quartiles of all different texts and some way
beyond them. Texts are read once; only their measures are grouped and joined.
"""

from __future__ import annotations

import base64
import os
import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jigger.session import save_table

#: A band reaches SPREAD times the distance between the quartiles beyond them, and at least
#: MARGIN of the median, plus NOISE of it divided by the root of the number of tokens.
SPREAD, MARGIN, NOISE = 3.0, 0.05, 1.0
#: Additional share of characters in single bytes that is accepted whatever the quartiles.
BYTE_MARGIN = 0.05
#: Base rules: fewest words, and highest percentage of words in runs of RUN words that the text repeats.
FEWEST_WORDS, MOST_REPEATED, RUN = 10, 20, 5
SYMBOLS = "#*$%&|<>"
_WHITE = " \t\n\v\f\r"
#: Bytes of text that are measured at once.
_CHUNK = 2_000_000
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens"]
MEASURES = ["chars_per_token", "byte_share", "token_entropy"]


@lru_cache(maxsize=1)
def vocabularies(folder: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The vocabulary of many languages, and which code points beyond ASCII the one with byte fallback lacks."""
    with open(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    lacks = np.ones(0x110000, bool)
    lacks[[ord(c) for c in map(pieces.id_to_piece, range(pieces.vocab_size())) if len(c) == 1]] = False
    lacks[:128] = False
    return tiktoken.Encoding("many languages", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={}), lacks


def script(text: str) -> str:
    """The script most letters of a text belong to, as the first word of their Unicode names."""
    seen: Counter[str] = Counter()
    for letter, n in Counter(text).items():
        if letter.isalpha():
            seen[unicodedata.name(letter, "UNKNOWN").split()[0]] += n
    return min(seen, key=lambda s: (-seen[s], s), default="")


def repeated_words(words: np.ndarray, owner: np.ndarray, n_texts: int, run: int = RUN) -> np.ndarray:
    """Per text, how many words lie in a run of ``run`` words that the text holds twice or more.

    ``words`` numbers the words of all texts in order, ``owner`` their texts. Runs are
    numbered exactly, one word longer at a time.
    """
    names = words.astype(np.int64)
    for size in range(2, run + 1):
        if len(names) < 2:
            return np.zeros(n_texts, np.int64)
        names = pd.factorize(names[:-1] * (int(words.max()) + 1) + words[size - 1:])[0].astype(np.int64)
    inside = np.flatnonzero(owner[:len(names)] == owner[run - 1:])
    same, _ = pd.factorize(names[inside] * n_texts + owner[inside])
    starts = inside[np.bincount(same)[same] > 1] if len(same) else inside
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + run, -1)
    return np.bincount(owner, weights=np.cumsum(edges[:-1]) > 0, minlength=n_texts).astype(np.int64)


def measure(texts: pa.Array, folder: str) -> dict[str, np.ndarray]:
    """COUNTS and MEASURES of each text; NULL counts as empty, and without tokens the measures are NaN."""
    texts = texts.fill_null("")
    n = len(texts)
    split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    owner = pc.list_parent_indices(split).to_numpy().astype(np.int64)
    coded = split.flatten().dictionary_encode()
    codes = coded.indices.to_numpy().astype(np.int64)
    vocabulary = coded.dictionary.to_pylist()
    if "" in vocabulary:  # a text without words splits into one empty string
        real = codes != vocabulary.index("")
        owner, codes = owner[real], codes[real]
    strings = texts.to_pylist()
    out = {
        "n_words": np.bincount(owner, minlength=n),
        "word_chars": np.array([len(t) - sum(map(t.count, _WHITE)) for t in strings]),
        "n_symbols": np.array([sum(map(t.count, SYMBOLS)) for t in strings]),
        "n_dup_lines": np.array([len(x) - len(set(x)) for x in
                                 ([line for line in t.split("\n") if line.strip(_WHITE)] for t in strings)]),
        "n_repeat_words": repeated_words(codes, owner, n),
    }
    many, lacks = vocabularies(folder)
    spelled = [many.encode_ordinary(" " + word) for word in vocabulary]
    lengths = np.array([len(ids) for ids in spelled], np.int64)
    flat = np.fromiter((i for ids in spelled for i in ids), np.int64, int(lengths.sum()))
    out["n_tokens"] = n_tokens = np.bincount(owner, weights=lengths[codes], minlength=n).astype(np.int64)

    unknown = np.array([0 if t.isascii() else int(lacks[np.frombuffer(t.encode("utf-32-le"), np.uint32)].sum()) for t in strings])
    with np.errstate(invalid="ignore"):
        out["chars_per_token"], out["byte_share"] = out["word_chars"] / n_tokens, unknown / out["word_chars"]
    # All tokens of all texts, then the share of each token in its text.
    begin = np.cumsum(lengths) - lengths
    of_word = lengths[codes]
    at = np.arange(of_word.sum()) - np.repeat(np.cumsum(of_word) - of_word, of_word) + np.repeat(begin[codes], of_word)
    key, seen = np.unique(np.repeat(owner, of_word) * many.n_vocab + flat[at], return_counts=True)
    text = key // many.n_vocab
    share = seen / n_tokens[text]
    out["token_entropy"] = np.where(n_tokens > 0, np.bincount(text, weights=-share * np.log2(share), minlength=n), np.nan)
    return out


def measure_documents(documents: DataFrame, tokenizer_dir: str) -> DataFrame:
    """``documents`` without ``text``, with COUNTS, MEASURES and ``writing``: the language in
    ``lang`` or, where that is missing or blank, the script of the text. Columns of these
    names are replaced."""
    added = [*COUNTS, *MEASURES, "writing"]
    kept = [c for c in documents.columns if c.lower() not in ("text", *added)]
    rows = documents.select("text", *kept)
    has_lang = "lang" in kept

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(pc.binary_length(batch.column(0)).fill_null(0).to_numpy())
            cuts = [0, *(np.flatnonzero(np.diff(ends // _CHUNK)) + 1).tolist(), batch.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                part = batch.slice(a, b - a)
                if not part.num_rows:
                    continue
                texts = part.column(0).cast(pa.string())
                found = measure(texts, tokenizer_dir)
                langs = part.column("lang").to_pylist() if has_lang else [None] * part.num_rows
                writing = [lang if lang and lang.strip() else script(t.as_py() or "") for lang, t in zip(langs, texts)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[1:], *[pa.array(found[c], pa.int64()) for c in COUNTS],
                     *[pa.array(found[c], pa.float64(), from_pandas=True) for c in MEASURES], pa.array(writing)],
                    [*part.schema.names[1:], *added])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "text"]
    return rows.mapInArrow(run, ", ".join([*fields, *[f"{c} long" for c in COUNTS], *[f"{c} double" for c in MEASURES],
                                           "writing string"]))


def accepted_bands(measured: DataFrame) -> DataFrame:
    """(writing, size, low, high): quartiles of each measure, as structs named by MEASURES.

    ``size`` is the number of words as a power of two. Texts with equal measures count
    once, so a page that was copied a million times has one vote. Values are counted in
    steps of a thousandth, which makes the quartiles exact and the same on every run.
    """
    steps = [F.round(F.col(c) * 1000).cast("long").alias(c) for c in MEASURES]
    different = (measured.where("n_tokens > 0").select("writing", "size", "n_tokens", "word_chars", *steps).distinct())
    names = F.explode(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).alias("value")) for c in MEASURES]))
    counted = different.select("writing", "size", names.alias("m")).groupBy(
        "writing", "size", "m.measure", "m.value").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("writing", "size", "measure")
    placed = counted.withColumn("below", F.sum("n").over(group.orderBy("value"))).withColumn("all", F.sum("n").over(group))
    quartile = {name: F.min(F.when(F.col("below") >= F.col("all") * share, F.col("value"))) / 1000
                for name, share in (("low", 0.25), ("middle", 0.5), ("high", 0.75))}
    return placed.groupBy("writing", "size").pivot("measure", MEASURES).agg(
        F.struct(*[value.alias(name) for name, value in quartile.items()]))


def judge_documents(documents: DataFrame, tokenizer_dir: str) -> DataFrame:
    """One row per document: its columns but ``text``, what ``measure_documents`` adds,
    ``base_failed`` and ``kept``.

    A document fails the base rules with fewer than FEWEST_WORDS words or with more than
    MOST_REPEATED percent of them in repeated runs. It is kept if it passes them and every
    measure lies in the band of its language and length. NULL, empty and blank texts have no
    words and fail; repeated rows are judged alike; an empty table gives no rows.
    """
    measured = measure_documents(documents, tokenizer_dir)
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    size = F.floor(F.log2(F.greatest("n_words", F.lit(1)))).cast("int")
    columns = [c for c in measured.columns if c.lower() not in ("base_failed", "kept")]
    measured = save_table(measured.select(*columns, failed.alias("base_failed")), "fertility")
    bands = save_table(accepted_bands(measured.where("not base_failed").withColumn("size", size)), "fertility")
    # Documents travel as one struct, so that none of their columns can clash with those of the bands.
    documents = measured.select("writing", size.alias("size"), F.struct("*").alias("document"))

    def inside(name: str):
        value, band = F.col(f"document.{name}"), F.col(name)
        least = (F.lit(BYTE_MARGIN) if name == "byte_share"
                 else band["middle"] * (MARGIN + NOISE / F.sqrt(F.greatest("document.n_tokens", F.lit(1)))))
        reach = F.greatest(SPREAD * (band["high"] - band["low"]), least)
        return value.between(band["low"] - reach, band["high"] + reach)

    fits = F.coalesce(inside(MEASURES[0]) & inside(MEASURES[1]) & inside(MEASURES[2]), F.lit(False))
    return documents.join(bands, ["writing", "size"], "left").select(
        "document.*", (~F.col("document.base_failed") & fits).alias("kept"))
