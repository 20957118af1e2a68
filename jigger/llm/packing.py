"""Pack documents into training sequences of bounded length, in order.

The token stream of consecutive documents is cut into windows by dynamic programming.
Cuts may fall at the end of a document (free), of a sentence (a small penalty) or, in
text without sentence ends, at regular places (a larger one); a window costs the padding
it needs, and the cheapest chain of windows wins. The best start for each end comes from
a queue of starts within reach that is kept in rising order of cost, so the work grows
with the number of possible cuts only.

Every Spark partition packs the documents it reads, so nothing is shuffled; only the last
window of a partition may be short for want of text.
"""

from __future__ import annotations

import base64
import os
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

END_OF_DOCUMENT = 1
#: What a cut inside a document costs, in tokens of padding.
SENTENCE_CUT, HARD_CUT = 4, 64
#: Without a sentence end for HARD_GAP tokens, cuts are allowed every HARD_STEP tokens.
HARD_GAP, HARD_STEP = 512, 64
#: Tokens that are packed at once.
STRETCH = 500_000
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokenizer:
    """Token ids of byte_bpe_50k.json.

    Texts in common European letters take the faster library, which knows the same
    vocabulary; others, and those that spell out a special token, the file itself.
    """

    def __init__(self, folder: str):
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.fast = tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
        self.ends_sentence = np.zeros(max(ranks.values()) + 2, bool)
        self.ends_sentence[[i for t, i in ranks.items() if t.rstrip(b"\"')")[-1:] in (b".", b"!", b"?", b"\n")]] = True

    def __call__(self, text: str) -> np.ndarray:
        if text and (max(text) >= "ɐ" or "<|" in text):
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.fast.encode_to_numpy(text, disallowed_special=()).astype(np.uint32, copy=False)


@lru_cache(maxsize=1)
def tokenizer(folder: str) -> ByteTokenizer:
    return ByteTokenizer(folder)


def cuts(places: np.ndarray, penalties: np.ndarray, length: int) -> list[int]:
    """The cheapest chain of cuts from 0 to the last place, as indexes into ``places``.

    ``places`` rise from 0 in steps of at most ``length``. A window is padded to
    ``length`` unless its own length is a power of two.
    """
    at, fee = places.tolist(), penalties.tolist()
    index = {}
    short = [length >> i for i in range(1, 4)]
    cost, back = [0] * len(at), [0] * len(at)
    queue = deque([0])  # starts in reach; cost + place rises from left to right
    index[0] = 0
    for j in range(1, len(at)):
        end = at[j]
        while end - at[queue[0]] > length:
            queue.popleft()
        i = queue[0]
        best = cost[i] + length - end + at[i]
        for size in short:
            k = index.get(end - size)
            if k is not None and cost[k] < best:
                best, i = cost[k], k
        cost[j], back[j] = best + fee[j], i
        value = cost[j] + end
        while queue and cost[queue[-1]] + at[queue[-1]] >= value:
            queue.pop()
        queue.append(j)
        index[end] = j
    chain = [len(at) - 1]
    while chain[-1]:
        chain.append(back[chain[-1]])
    return chain[::-1]


def _places(ids: np.ndarray, document_ends: np.ndarray, ends_sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a stretch of tokens may be cut, and at what penalty."""
    sentence = np.flatnonzero(ends_sentence[ids]) + 1
    marks = np.union1d(np.union1d(sentence, document_ends), [0, len(ids)])
    gaps = np.diff(marks)
    wide = np.flatnonzero(gaps > HARD_GAP)
    hard = [np.arange(marks[i] + HARD_STEP, marks[i + 1], HARD_STEP) for i in wide]
    places = np.union1d(marks, np.concatenate(hard)) if hard else marks
    penalties = np.where(np.isin(places, document_ends), 0, np.where(np.isin(places, sentence), SENTENCE_CUT, HARD_CUT))
    penalties[-1] = 0
    return places, penalties


def pack(documents: DataFrame, tokenizer_dir: str, length: int = 2048) -> DataFrame:
    """(doc_id, start, length, ids, doc_tokens, sequence_id, offset), one row per piece.

    A document's tokens are its text's ids and a closing 1. ``ids`` holds a piece's tokens
    as little-endian unsigned 32-bit integers, ``start`` their place in the document and
    ``offset`` their place in the sequence. Each token is in exactly one piece; sequences
    hold at most ``length`` tokens and keep the documents' order within a partition.
    NULL and empty texts are just the closing token. Rows are packed as they come, repeated
    ones and NULL ids too; an empty table gives no pieces.
    """
    if length < HARD_GAP or length & (length - 1):
        raise ValueError(f"length must be a power of two of at least {HARD_GAP}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(tokenizer_dir)
        sequence = TaskContext.get().partitionId() << 33
        held: list[tuple] = []  # (doc_id, start, ids, tokens of the whole document)
        size = 0

        def flush(last: bool) -> pa.RecordBatch:
            nonlocal held, size, sequence
            ids = np.concatenate([h[2] for h in held])
            ends = np.cumsum([len(h[2]) for h in held])
            places, penalties = _places(ids, ends[[h[1] + len(h[2]) == h[3] for h in held]], encode.ends_sentence)
            edges = places[cuts(places, penalties, length)]
            if not last and len(edges) > 2:
                edges = edges[:-1]  # the last window goes on with the next documents
            breaks = np.union1d(np.r_[0, ends][np.r_[0, ends] <= edges[-1]], edges)
            begin, stop = breaks[:-1], breaks[1:]
            owner = np.searchsorted(ends, begin, side="right")
            window = np.searchsorted(edges, begin, side="right") - 1
            from_doc = np.array([h[1] for h in held])[owner] + begin - np.r_[0, ends][owner]
            raw = ids.astype("<u4").tobytes()
            out = pa.RecordBatch.from_arrays(
                [pa.array([held[i][0] for i in owner], pa.int64()), pa.array(from_doc, pa.int64()),
                 pa.array(stop - begin, pa.int64()),
                 pa.array([raw[4 * a:4 * b] for a, b in zip(begin.tolist(), stop.tolist())], pa.binary()),
                 pa.array([held[i][3] for i in owner], pa.int64()), pa.array(sequence + window, pa.int64()),
                 pa.array(begin - edges[window], pa.int64())],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            sequence += len(edges) - 1
            rest, cut = [], int(edges[-1])
            for (doc, start, part, total), end in zip(held, ends.tolist()):
                if end > cut:
                    skip = max(0, cut - end + len(part))
                    rest.append((doc, start + skip, part[skip:], total))
            held, size = rest, len(ids) - cut
            return out

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode(text.as_py() or ""), np.uint32(END_OF_DOCUMENT))
                for start in range(0, len(ids), STRETCH):
                    held.append((doc, start, ids[start:start + STRETCH], len(ids)))
                    size += len(held[-1][2])
                    if size >= STRETCH:
                        yield flush(last=False)
        if held:
            yield flush(last=True)

    return documents.select(documents["doc_id"].cast("long"), "text").mapInArrow(
        run, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
