"""Toxicity scores from a string-kernel support vector machine with Nyström landmarks.

Two words are alike when they share many four-letter subsequences; each counts less the
wider it is spread, so an insult with letters put in between, dropped or changed still
resembles the plain one. The kernel of a word with every landmark (words of the training
sample) gives its Nyström features, on which a linear support vector machine is trained.
As a linear function of subsequence counts, the machine folds into one table of weights
per subsequence, so scoring a word takes a few look-ups and no landmark is visited again.

Only whole documents are labelled. Every word of a clean document is a clean example; of a
toxic one only words whose letters appear far more often in toxic documents than chance
allows, each weighing as much as the number of documents that hold it. A document's
score comes from its strongest word and its number of suspicious words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Letters a word is read in; longer words are read in overlapping pieces.
WIDTH = 24
#: Gap-weighted subsequences: widest spread and decay per letter.
SPREAD, DECAY = 6, 0.6
LETTERS = 48
START, END = 46, 47
LANDMARKS = 192
#: Bounds of the training sample: toxic and clean documents.
TOXIC_SAMPLE, CLEAN_SAMPLE = 1500, 2500
#: Standard deviations by which letters must be more frequent in toxic documents than chance allows.
SUSPICION = 5.0
#: Subsequences are told apart by their numbers' hash; a table has a weight for each.
TABLE = 1 << 17
#: Words that are compared at once; small pieces keep using the same memory.
_AT_ONCE = 8192
#: Marks that only tear a word apart are read over.
_MARKS = "-_.,;:!?*'\"()|"
_NOISE = str.maketrans("", "", _MARKS)
_PICKS = [(a, b, c) for c in range(3, SPREAD) for b in range(2, c) for a in range(1, b)]


def pieces(word: str) -> list[str]:
    if len(word) <= WIDTH:
        return [word]
    return [word[i:i + WIDTH] for i in range(0, len(word) - WIDTH // 2, WIDTH // 2)]


def letter_codes(words: list[str]) -> np.ndarray:
    """One row per word: marks for start and end around codes from 0 to 45, then -1."""
    points = np.array(words, dtype=f"U{WIDTH}").view(np.uint32).reshape(len(words), WIDTH).astype(np.int64)
    codes = np.where((points >= 97) & (points <= 122), points - 97, 26 + points * 7 % 20)
    codes[points == 0] = -1
    out = np.full((len(words), WIDTH + 2), -1, np.int64)
    out[:, 0], out[:, 1:-1] = START, codes
    out[np.arange(len(words)), (points != 0).sum(axis=1) + 1] = END
    return out


def subsequences(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """(rows, subsequence numbers, weight) for each way to pick four letters at fixed distances."""
    for first in range(codes.shape[1] - 3):
        for a, b, c in _PICKS:
            if first + c < codes.shape[1]:
                rows = np.flatnonzero(codes[:, first + c] >= 0)
                if len(rows):
                    part = codes[rows]
                    number = ((part[:, first] * LETTERS + part[:, first + a]) * LETTERS
                              + part[:, first + b]) * LETTERS + part[:, first + c]
                    yield rows, (number * 0x9E3779B1 >> 15) % TABLE, DECAY ** (c - 3)


def project(words: list[str], table: np.ndarray) -> np.ndarray:
    """Sum of the table's rows over each word's weighted subsequences, scaled to unit self-similarity."""
    if len(words) > _AT_ONCE:
        return np.concatenate([project(words[i:i + _AT_ONCE], table) for i in range(0, len(words), _AT_ONCE)])
    total = np.zeros((len(words), *table.shape[1:]), np.float32)
    norm = np.full(len(words), 1e-9)
    for rows, numbers, weight in subsequences(letter_codes(words)):
        total[rows] += np.float32(weight) * table[numbers]
        norm[rows] += weight**2
    return total / np.sqrt(norm).astype(np.float32).reshape(-1, *[1] * (table.ndim - 1))


def _machine(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, by Newton steps; the last is the offset."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)]).astype(np.float64)
    w = np.zeros(x.shape[1])
    for _ in range(30):
        inside = y * (x @ w) < 1
        part = x[inside] * weight[inside, None]
        new = np.linalg.solve(part.T @ x[inside] + ridge * weight.sum() * np.eye(len(w)), part.T @ y[inside])
        if np.abs(new - w).max() < 1e-6:
            break
        w = new
    return w


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(len(w)), x.T @ (y - p) - 0.05 * w)
    return w


@dataclass
class ToxicityModel:
    """``table``: weight of each subsequence; ``offset``: of a word; ``blend``: from a document's evidence to its log-odds."""

    table: np.ndarray
    offset: float
    blend: np.ndarray

    def evidence(self, texts: list[str | None]) -> np.ndarray:
        """Per text: its strongest word, and how many words are suspicious, outright and by length."""
        known: dict[str, int] = {}
        found = [[known.setdefault(w, len(known)) for w in (t or "").lower().translate(_NOISE).split()] for t in texts]
        parts = [pieces(w) for w in known]
        owner = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
        margin = np.full(len(known), -2.0)
        flat = [p for part in parts for p in part]
        for i in range(0, len(flat), 50_000):
            np.maximum.at(margin, owner[i:i + 50_000], project(flat[i:i + 50_000], self.table) + self.offset)
        out = np.zeros((len(texts), 3))
        out[:, 0] = -2.0
        for i, words in enumerate(found):
            if words:
                own = margin[words]
                hits = float((own > 0).sum())
                out[i] = max(own.max(), -2.0), np.log1p(hits), np.log1p(1000 * hits / len(words))
        return out

    def score(self, texts: list[str | None]) -> np.ndarray:
        x = self.evidence(texts)
        return 1 / (1 + np.exp(-np.clip(x @ self.blend[:-1] + self.blend[-1], -30, 30)))


def _runs(codes: np.ndarray) -> np.ndarray:
    """A number for each four letters in a row, 0 past the end of a word."""
    runs = ((codes[:, :-3] * LETTERS + codes[:, 1:-2]) * LETTERS + codes[:, 2:-1]) * LETTERS + codes[:, 3:]
    return np.where(codes[:, 3:] < 0, 0, runs).astype(np.int32)


def _spread(held: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` columns of ``held`` (documents x words), each holding as many documents as possible that the
    columns before do not, so that words of small languages get their turn."""
    chosen: list[int] = []
    waiting = np.ones(len(held), bool)
    while len(chosen) < min(most, held.shape[1]):
        gain = held[waiting].sum(axis=0)
        gain[chosen] = -1
        best = int(gain.argmax())
        if gain[best] <= 0:  # every document has a word; begin another round
            if waiting.all():
                break
            waiting[:] = True
            continue
        chosen.append(best)
        waiting &= ~held[:, best]
    return np.array(chosen, np.int64)


def train(texts: list[str], label: np.ndarray, seed: int = 7) -> ToxicityModel:
    """A model from whole texts and their labels (1: toxic, 0: clean)."""
    if len(set(label.tolist())) < 2:
        base = 9.0 if len(label) and label[0] else -9.0
        return ToxicityModel(np.zeros(TABLE, np.float32), -1.0, np.array([0.0, 0.0, 0.0, base]))
    known: dict[str, int] = {}
    bags = [np.unique([known.setdefault(p, len(known)) for w in dict.fromkeys(t.lower().translate(_NOISE).split())
                       for p in pieces(w)]).astype(np.int64) for t in texts]
    words, rng = list(known), np.random.default_rng(seed)
    del known
    n_clean, n_toxic = float((1 - label).sum()), float(label.sum())

    def surprise(in_clean: np.ndarray, in_toxic: np.ndarray) -> np.ndarray:
        """Standard deviations between the shares of toxic and clean documents that hold something."""
        pooled = (in_clean + in_toxic + 1) / (n_clean + n_toxic + 2)
        return (in_toxic / n_toxic - in_clean / n_clean) / np.sqrt(pooled * (1 - pooled) * (1 / n_clean + 1 / n_toxic))

    # First suspicion: a word, or four letters in a row, that toxic documents hold more often than chance allows.
    runs = np.concatenate([_runs(letter_codes(words[i:i + _AT_ONCE])) for i in range(0, len(words), _AT_ONCE)])
    names, runs = np.unique(runs, return_inverse=True)
    seen = np.zeros((2, len(names)))
    for bag, toxic in zip(bags, label):
        seen[int(toxic), np.unique(runs[bag])] += 1
    by_run = surprise(*seen)
    by_run[names == 0] = 0
    margin = np.sort(by_run[runs], axis=1)[:, -2]  # two such runs, as one may open innocent words too
    del seen, by_run, names, runs

    clean = np.unique(np.concatenate([b for b, t in zip(bags, label) if not t]))
    in_clean = np.bincount(np.concatenate([b for b, t in zip(bags, label) if not t]), minlength=len(words))
    in_toxic = np.bincount(np.concatenate([b for b, t in zip(bags, label) if t]), minlength=len(words))
    margin = np.maximum(margin, surprise(in_clean, in_toxic))
    # Each word is judged on its own, so one of a small language needs no more evidence than others.
    suspect = (margin > SUSPICION) & (in_clean / n_clean < in_toxic / n_toxic / 20)
    toxic = np.flatnonzero(suspect)
    clean = clean[~suspect[clean]]
    held = np.array([np.isin(toxic, b, assume_unique=True) for b, t in zip(bags, label) if t])
    table, offset = np.zeros(TABLE, np.float32), -1.0
    for turn in range(3):  # each time with the clean words that looked worst the last time
        if not len(toxic) or not len(clean):
            break
        if turn:
            margin = project(words, table) + offset
        hard = clean[np.argsort(-margin[clean])[:5000]]
        chosen = np.unique(np.r_[hard, rng.choice(clean, min(len(clean), 15_000), replace=False)])
        marks = np.r_[toxic[_spread(held, LANDMARKS // 2)],
                      rng.choice(chosen, min(len(chosen), LANDMARKS // 2), replace=False)]
        base = np.zeros((TABLE, len(marks)), np.float32)
        norm = np.full(len(marks), 1e-9)
        for own, numbers, weight in subsequences(letter_codes([words[i] for i in marks])):
            np.add.at(base, (numbers, own), np.float32(weight))
            norm[own] += weight**2
        base /= np.sqrt(norm).astype(np.float32)
        value, vector = np.linalg.eigh(project([words[i] for i in marks], base).astype(np.float64))
        keep = value > 1e-4 * value.max()
        nystrom = vector[:, keep] / np.sqrt(value[keep])
        own = np.r_[toxic, chosen]
        y = np.r_[np.ones(len(toxic)), -np.ones(len(chosen))]
        weight = np.sqrt(in_toxic[toxic])
        share = np.r_[0.5 * weight / weight.sum(), np.full(len(chosen), 0.5 / len(chosen))] * len(y)
        w = _machine(project([words[i] for i in own], base) @ nystrom, y, share)
        table, offset = base @ (nystrom @ w[:-1]).astype(np.float32), float(w[-1])
        del base
    model = ToxicityModel(table, offset, np.zeros(4))
    model.blend = _logistic(np.vstack([model.evidence(texts[i:i + 500]) for i in range(0, len(texts), 500)]), label)
    return model


def fit_toxicity(documents: DataFrame, labels: DataFrame, seed: int = 7) -> ToxicityModel:
    """Train on ``documents`` (doc_id, text) that ``labels`` (doc_id, toxic) mark.

    At most TOXIC_SAMPLE toxic and CLEAN_SAMPLE clean ids are drawn from the labels alone, so
    documents are read once, with nothing shuffled, and only texts of the sample reach the
    driver, whole. Rows whose id, text or label is NULL are left out. With no toxic or no clean
    rows the model gives every text the share of toxic labels, or 0 without any.
    """
    labels = labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic").distinct()
    order = F.xxhash64("doc_id", F.lit(seed))
    toxic, clean = (labels.where(F.col("toxic") == label).orderBy(order, "doc_id").limit(most)
                    for label, most in ((1, TOXIC_SAMPLE), (0, CLEAN_SAMPLE)))
    rows = (documents.where("text is not null").select("doc_id", "text")
            .join(F.broadcast(toxic.unionByName(clean)), "doc_id").select("text", "toxic").toArrow())
    rows = rows.sort_by([("text", "ascending"), ("toxic", "ascending")])  # the same model whatever the order of rows
    return train(rows.column("text").to_pylist(), rows.column("toxic").to_numpy().astype(float), seed)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher: more likely toxic) to ``documents``.

    Whole texts are read. NULL, empty and blank texts get the score of a text without
    suspicious words. An existing column ``score`` is replaced, all others are kept;
    every row gets a score of its own.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)  # a fixed size: one number per subsequence

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                scores = shared.value.score(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores, pa.float64())],
                                                 [*part.schema.names, "score"])

    documents = documents.drop("score")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return documents.mapInArrow(run, f"{fields}, score double")
