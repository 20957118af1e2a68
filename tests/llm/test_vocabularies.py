"""Tokenizer rules and the audit of source vocabularies, against brute force on small made-up rows."""

import os
import random
import re
from collections import Counter, defaultdict

import pytest

from jigger.llm import source_divergence, token_fertility

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
TERMS = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def rows():
    """Made-up documents in two languages and one without, with repeated runs, lines and rows, NULLs and long terms."""
    rng = random.Random(11)
    syllables = "ba ce di fo gu ha lert mund über naïve strand".split()

    def prose(n):
        words = [rng.choice(syllables) + rng.choice(syllables) for _ in range(n)]
        return " ".join(w.capitalize() + rng.choice(["", ",", " 7", "\n", " #"]) for w in words)

    texts = [prose(rng.randint(0, 90)) for _ in range(80)]
    texts += [texts[0]] * 3 + ["a b c d e f " * 20, "same line\nsame line\n \nsame line", "", "  ", None, "x\x00y\x1cz w"]
    texts += ["langes" * 40 + rng.choice("xyz") for _ in range(12)] + ["今天我们在河边喝了一杯冷茶"] * 3
    made = [(i, t, ("en", "de", None)[i % 3], f"s{i % 5}" if i % 7 else None) for i, t in enumerate(texts)]
    return made + made[:4] + [(900, "7 7 7", "xx", "s1"), (901, None, "xx", "s2"), (902, "lone", "yy", "s1")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(4)


def counts(text):
    text = text or ""
    words = WORDS.findall(text)
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    again = {run for run, n in Counter(runs).items() if n > 1}
    covered = {i + k for i, run in enumerate(runs) if run in again for k in range(5)}
    lines = [line for line in text.split("\n") if WORDS.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_text_counts_match_brute_force(docs, rows):
    got = token_fertility.judge_documents(docs, os.environ["TOKENIZER_DIR"]).collect()
    assert Counter((r.doc_id, *[r[c] for c in token_fertility.COUNTS[:5]]) for r in got) == Counter(
        (i, *counts(t)) for i, t, _, _ in rows)
    for r in got:
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_tokenizers_reject_text_unlike_its_language(spark):
    """Plain prose stays; the same words with signs glued on or one word over and over go. All rows are made up."""
    rng = random.Random(4)
    common = "the house by river was old and people who lived there had gone away long before winter came with snow".split()
    prose = [" ".join(rng.choice(common) for _ in range(80)) for _ in range(60)]
    junk = [" ".join(w + "%%&" for w in prose[0].split()), " ".join(f"snow{'!' * (i % 9)}" for i in range(80))]
    data = [(i, t, "en", 5, 6) for i, t in enumerate(prose + junk)] + [(99, "Снег " * 2 + "идёт", None, 5, 6)]
    frame = spark.createDataFrame(data, "doc_id long, text string, lang string, size int, kept int")
    got = token_fertility.judge_documents(frame, os.environ["TOKENIZER_DIR"])
    assert {r.doc_id for r in got.collect() if r.kept} == set(range(60))
    assert got.where("size = 5").count() == len(data)
    assert [r.writing for r in got.where("doc_id = 99").collect()] == ["CYRILLIC"]


def test_single_bytes_are_counted():
    import pyarrow as pa
    found = token_fertility.measure(pa.array(["plain words", "ꙮꙮ ꙮ", None]), os.environ["TOKENIZER_DIR"])
    assert found["byte_share"][0] == 0 and found["byte_share"][1] > 0.5 and found["n_tokens"][2] == 0


def expected_audit(rows):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    documents, used = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter))
    for _, text, lang, source in rows:
        found = TERMS.findall((text or "").translate(lower))
        documents[lang or ""].update(set(found))
        used[lang or ""][source or ""].update(found)
    for lang, sources in used.items():
        kept = {t for t, n in documents[lang].items() if n >= 3}

        def share(count):
            whole = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // whole for t in kept}

        p, q = {s: share(c) for s, c in sources.items()}, share(sum(sources.values(), Counter()))
        for s in sources:
            pairs = [(-sum((p[s][t] - p[o][t])**2 // p[o][t] for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-((p[s][t] - q[t])**2 // q[t]), t.encode()) for t in kept if sources[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:200])):
                yield from ((lang, s, part, item.decode(), -value, rank + 1) for rank, (value, item) in enumerate(found))


def test_source_audit_matches_brute_force(docs, rows):
    got = source_divergence.audit(docs.withColumn("term", docs["doc_id"]))
    assert Counter(map(tuple, got.collect())) == Counter(expected_audit(rows))


def test_terms_are_found_at_every_prefix_length(spark):
    """Made-up terms that share long prefixes; only those in three documents stay."""
    texts = ["a" * n for n in (7, 8, 9, 31, 32, 33, 128, 700)] * 3 + ["a" * 127 + "b", "a" * 699 + "b", "a" * 8 + "c"] * 2
    frame = spark.createDataFrame([("", t) for t in texts], "lang string, text string")
    got = source_divergence.frequent_terms(frame).collect()
    assert sorted(len(r.term) for r in got) == [7, 8, 9, 31, 32, 33, 128, 700]


def test_counting_many_terms_takes_little_memory():
    """Made-up terms, 300,000 different ones; held as Python objects all at once, they would take several times as much."""
    import tracemalloc

    import numpy as np
    import pyarrow as pa
    letters = str.maketrans("0123456789", "abcdefghij")
    texts = [" ".join(str(i).translate(letters) for i in range(k, k + 1000)) for k in range(0, 300_000, 1000)]
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 300, "source": ["s1", "s2"] * 150, "text": texts})
    everything = source_divergence.Sieve(np.full(1 << 10, 2**64 - 1, np.uint64), None)
    tracemalloc.start()
    try:
        counted = source_divergence.count_batches(iter([batch]), ["lang", "source"], None, everything)
        assert sum(len(part) for part in counted) == 300_000
        assert tracemalloc.get_traced_memory()[1] < 25_000_000
    finally:
        tracemalloc.stop()


def test_shares_are_exact_for_large_counts():
    import numpy as np
    for count, total, n_terms in ((0, 0, 1), (10**15, 4 * 10**15, 7), (3, 10, 3)):
        assert source_divergence.shares(np.array([count]), np.array([total]), n_terms)[0] == (
            1 + 10**9 * (count + 1) // (total + n_terms))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert token_fertility.judge_documents(none, os.environ["TOKENIZER_DIR"]).count() == 0
    assert source_divergence.audit(none).count() == 0
