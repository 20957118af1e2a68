"""Vector codes against a plain version that compares every part with every entry in every round."""

import numpy as np
import pytest

from jigger.llm import vector_codes


def plain(vectors, parts, entries, rounds):
    x = np.floor(np.array(vectors) * 256).astype(int).reshape(len(vectors), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()

    def nearest():
        squares = ((x[:, :, None] - books[None]) ** 2).sum(axis=3)
        return squares.argmin(axis=2), squares.min(axis=2).sum(axis=1)

    for _ in range(rounds):
        code = nearest()[0]
        for part in range(parts):
            for entry in set(code[:, part].tolist()):
                own = x[code[:, part] == entry, part]
                books[part, entry] = own.sum(axis=0) // len(own)
    return *nearest(), books


@pytest.mark.parametrize("n, rounds", [(300, 4), (5, 2)])
def test_codes_match_full_comparison(spark, n, rounds):
    rng = np.random.default_rng(n)
    vectors = np.round(rng.standard_normal((n, 8)) * 3) / 64  # coarse values, so that many distances tie
    rows = [(i, v.tolist(), i % 3, "x") for i, v in enumerate(vectors)]
    odd = [(600, None, 1, "x"), (601, [float("nan")] * 8, 1, "x"), (602, [1.0, None], 1, "x"), (603, [], 1, "x"),
           (604, [1.0] * 4, 1, "x"), (605, [float("inf")] * 8, None, "x")]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, code string").repartition(5)
    coded, books = vector_codes.compress(frame, parts=4, entries=16, rounds=rounds)
    code, error, want = plain(vectors, 4, 16, rounds)
    assert (books == want).all()
    got = {r.vec_id: r for r in coded.collect()}
    assert set(got) == set(range(n))
    assert all(list(got[i].code) == code[i].tolist() and got[i].error == error[i] and got[i].label == i % 3 for i in range(n))


def test_repeated_and_missing_rows(spark):
    schema = "vec_id long, embedding array<float>, label int"
    coded, books = vector_codes.compress(spark.createDataFrame([(1, [0.5] * 16, None)] * 3 + [(None, [0.1] * 16, 2)], schema))
    assert sorted((r.vec_id is None, r.error) for r in coded.collect()) == [(False, 0)] * 3 + [(True, 0)]
    assert books.shape == (16, 4, 1)
    assert vector_codes.compress(spark.createDataFrame([], schema))[0].count() == 0
