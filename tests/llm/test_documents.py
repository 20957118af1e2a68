"""Text operators against brute force, round trips and held-out accuracy, on small made-up rows."""

import hashlib
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from jigger.llm import line_duplicates, mixing, near_duplicates, packing, repeated_passages, toxicity
from jigger.llm.texts import small_parts

WORDS = [a + b for a in "ba ce di fo gu ha".split() for b in "rn lt mp st nk".split()]


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, shared passages, repeated rows, NULL, empty and long texts."""
    rng = random.Random(3)

    def prose(n):
        return " ".join(rng.choice(WORDS) + ("\n" if rng.random() < 0.05 else "") for _ in range(n))

    base = [prose(rng.randint(1, 120)) for _ in range(60)]
    near = [" ".join(["odd", *t.split(" ")[1:]]) for t in base[:20]]
    shared = prose(60)
    texts = base + near + base[:5] + [prose(30) + shared + prose(30) for _ in range(5)] + [prose(4000), "", "  ", None]
    made = [(i, t, f"s{i % 4}" if i % 9 else None) for i, t in enumerate(texts)]
    return made + made[:3] + [(None, base[1], "s1"), (4, "another text under a used id", "s1")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)


def test_near_duplicates_match_brute_force(docs, rows):
    sets = [set(near_duplicates.shingle_set((t or "").encode(), 3).tolist()) for _, t, _ in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                label = [label[j] if x == label[i] else x for x in label]
    first = {}
    for (doc, _, _), x in zip(rows, label):
        if doc is not None:
            first[x] = min(first.get(x, doc), doc)
    want = Counter((r[0], len(s), first.get(x)) for r, s, x in zip(rows, sets, label))
    got = near_duplicates.group_near_duplicates(docs, words=3, percent=85)
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got.collect()) == want


def test_groups_around_the_threshold_match_brute_force(spark):
    """Made-up variants of one text, most of them linked with only some of the others."""
    rng = random.Random(7)
    base = [f"w{i}" for i in range(150)]
    texts = [" ".join(f"v{rng.random()}" if rng.random() < rate else w for w in base)
             for rate in (0.02, 0.05, 0.08) for _ in range(60)]
    sets = [near_duplicates.shingle_set(t.encode(), 3) for t in texts]
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            shared = len(np.intersect1d(a, b))
            linked = 100 * shared >= 85 * (len(a) + len(b) - shared)
            differ = np.bitwise_count((near_duplicates.parity_bitmap(a) ^ near_duplicates.parity_bitmap(b)).view(np.uint64)).sum()
            assert differ <= len(a) + len(b) - 2 * shared
            if linked and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    got = near_duplicates.group_near_duplicates(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), words=3, percent=85)
    assert dict(got.select("doc_id", "component_id").collect()) == dict(enumerate(label))
    assert 1 < len(set(label)) < len(texts)


def test_superminhash_estimates_similarity():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 2**63, 1500).astype(np.uint64)
    one, two = near_duplicates.superminhash([pool[:1000], pool[500:]], 2000)
    assert abs((one == two).mean() - 1 / 3) < 0.05


def test_signatures_of_many_short_texts_need_little_memory():
    rng = np.random.default_rng(6)
    sets = [rng.integers(0, 2**64, 100, np.uint64) for _ in range(4000)]
    tracemalloc.start()
    near_duplicates.superminhash(sets, 100)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60_000_000


def test_texts_are_unpacked_in_small_parts():
    sizes = pa.array([3_000_000, 2_000_000, 9_000_000] + [1] * 1200)
    batch = pa.RecordBatch.from_arrays([sizes], ["n_bytes"])
    parts = [p.column(0).to_pylist() for p in small_parts(batch, sizes)]
    assert sum(parts, []) == sizes.to_pylist()
    assert [len(p) for p in parts] == [1, 1, 1, 500, 500, 200]


def test_repeated_passages_match_brute_force(docs, rows):
    texts = {t for _, t, _ in rows if t is not None}
    spans = Counter(t.encode()[i:i + 200] for _, t, _ in rows if t for i in range(len(t.encode()) - 199))
    got = {bytes(r.text_key): r for r in repeated_passages.remove_repeated_passages(docs).collect()}
    assert set(got) == {hashlib.md5(t.encode()).digest() for t in texts}
    for t in texts:
        data, gone = t.encode(), set()
        for i in range(len(data) - 199):
            if spans[data[i:i + 200]] > 1:
                gone.update(range(i, i + 200))
        row = got[hashlib.md5(data).digest()]
        assert bytes(row.kept) == bytes(b for i, b in enumerate(data) if i not in gone)
        assert sum(r.end - r.start for r in row.removed) == len(gone)


def test_lines_that_repeat_up_to_one_word_go(spark):
    lines = ["a b c d e f", "a b c X d e f", "a b Y d e f", "short line", "short line", "f e d c b a"]
    data = [(2, "\n".join(lines)), (1, "a b c d e f"), (3, None), (4, ""), (5, "a b X Y e f"), (1, "a b c d e f")]
    got = line_duplicates.remove_duplicate_lines(spark.createDataFrame(data, "doc_id long, text string")).collect()
    assert Counter(map(tuple, got)) == Counter(
        [(1, "a b c d e f", 1, 0)] * 2 + [(2, "short line\nf e d c b a", 6, 4), (3, None, 0, 0),
                                          (4, "", 1, 0), (5, "a b X Y e f", 1, 0)])


def test_copies_of_short_and_unspaced_lines_go(spark):
    """The lines are made up for this test."""
    data = [(1, "Share\n\n \n今天我们在河边喝了一杯冷茶\n二月五日"),
            (2, "Share\n\n \n今天我们在河边喝了一杯热茶\n三月五日\nShare this\n二月五日")]
    got = line_duplicates.remove_duplicate_lines(spark.createDataFrame(data, "doc_id long, text string"))
    assert {r.doc_id: (r.text, r.n_removed) for r in got.collect()} == {
        1: (data[0][1], 0), 2: ("\n \n三月五日\nShare this", 3)}


def test_lines_with_recurring_words_match_brute_force(spark):
    """Made-up table rows of few different words; a line goes for any earlier line one edit away."""
    rng = random.Random(5)
    lines = ["a b c d 0 1 0 0 5", "a b c d 0 0 1 0 7", "a b c d 0 0 1 0 9"]
    lines += [" ".join(rng.choice("01") for _ in range(rng.randint(1, 11))) for _ in range(150)]

    def one_edit(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) <= 1
        short, long = sorted((a, b), key=len)
        return any(long[:i] + long[i + 1:] == short for i in range(len(long)))

    words = [line.split() for line in lines]
    kept = [line for i, line in enumerate(lines) if not any(
        w == words[i] or min(len(w), len(words[i])) >= 5 and one_edit(w, words[i]) for w in words[:i])]
    got = line_duplicates.remove_duplicate_lines(spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string"))
    assert got.first().text.split("\n") == kept


def test_long_lines_are_narrowed_down_before_each_place_gets_a_key(spark):
    line = spark.createDataFrame([([str(i) for i in range(99)],)], "words array<string>")
    words, n = F.col("words"), F.size("words")
    assert line.select(F.inline(line_duplicates._stretches(words, n))).count() == 20
    one = F.array(F.struct(F.lit(1).alias("left_out"), F.lit(90).alias("start")))
    assert line.select(F.inline(line_duplicates._place_keys(words, n, one))).count() == 9


def test_mixture_meets_targets_and_is_stable(docs, rows):
    got = mixing.copy_counts(docs).collect()
    assert len(got) == len(rows) and all(r.taken <= 3 * r.size for r in got)
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
    again = mixing.copy_counts(docs.repartition(3)).collect()
    assert Counter(map(str, got)) == Counter(map(str, again))
    words = mixing.mix(docs).select(mixing.word_count().alias("n")).groupBy().sum("n").first()[0]
    assert words == sum(r.taken for r in got)


def test_packing_is_an_exact_round_trip(docs, rows):
    folder = os.environ["TOKENIZER_DIR"]
    whole = packing.tokenizer(folder).whole
    want = Counter((d, tuple(whole.encode(t or "", add_special_tokens=False).ids + [1])) for d, t, _ in rows)
    pieces = packing.pack(docs.coalesce(1), folder, 512).collect()
    filled, parts = Counter(), {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled[p.sequence_id] and p.length * 4 == len(p.ids)
        filled[p.sequence_id] += p.length
        parts.setdefault((p.doc_id, p.doc_tokens), []).append((p.start, tuple(np.frombuffer(p.ids, "<u4").tolist())))
    assert max(filled.values()) <= 512
    assert sum(filled.values()) == sum(len(t) * n for (_, t), n in want.items())
    for (doc, tokens), n in want.items():
        for start, ids in parts[doc, len(tokens)]:
            assert any(t[start:start + len(ids)] == ids for d, t in want if d == doc and len(t) == len(tokens))


def test_tokens_of_unusual_texts():
    encode = packing.tokenizer(os.environ["TOKENIZER_DIR"])
    for text in ["<|endoftext|> a", "naïve  café\n\n x", "日本語 テスト", "a b \t\t c", "x" * 5000, "1½ ²³ ǅ"]:
        assert encode(text).tolist() == encode.whole.encode(text, add_special_tokens=False).ids


def test_toxicity_on_held_out_texts(spark):
    """The insults are made up for this test."""
    rng = random.Random(9)

    def text(toxic):
        words = [rng.choice(WORDS) + rng.choice(WORDS) for _ in range(30)]
        return " ".join(words[:20] + (["grumblewort", "snotfizzle"] if toxic else []) + words[20:])

    made = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(300)] + [(300, None, 1), (301, "x", None), (None, "x", 1)]
    frame = spark.createDataFrame(made, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(frame.select("doc_id", "text"), frame.select("doc_id", "toxic"))
    held = [(text(i % 2 == 0), i % 2 == 0) for i in range(100)]
    assert np.mean([(s >= 0.5) == t for s, (_, t) in zip(model.score([t for t, _ in held]), held)]) >= 0.95
    altered = model.score(["you grum-blewort", "you snotfiizzle", "", None])
    assert altered[0] >= 0.5 and altered[1] > altered[2] == altered[3]
    scored = toxicity.score_toxicity(spark.createDataFrame([("a", 1.0)], "text string, score double"), model)
    assert scored.columns == ["text", "score"] and scored.count() == 1


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    for result in (near_duplicates.group_near_duplicates(none), repeated_passages.remove_repeated_passages(none),
                   line_duplicates.remove_duplicate_lines(none), mixing.copy_counts(none), mixing.mix(none),
                   packing.pack(none, os.environ["TOKENIZER_DIR"])):
        assert result.count() == 0


def test_scripts_without_spaces_are_recognised(spark):
    """First and last characters of such scripts, against Latin letters and signs of two and three bytes. Made up."""
    unspaced = ["฀", "ab ໿", "က", "៿", "é 々", "ヿ", "漢", "x\U00020000", "\U0003ffff"]
    others = ["", "plain", "naïve café", "— €", "෿", "᠀", "ꙮ 😀"]
    lines = spark.createDataFrame([(t,) for t in unspaced + others], "line string")
    found = lines.where(line_duplicates._unspaced(lines["line"])).collect()
    assert {r.line for r in found} == set(unspaced)
