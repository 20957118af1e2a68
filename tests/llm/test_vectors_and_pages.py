"""Vector, URL and archive operators on small made-up rows."""

import datetime as dt
import gzip
import time
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from jigger.llm import url_filters, vector_duplicates, vector_search, warc_derivatives


def made_vectors():
    rng = np.random.default_rng(2)
    x = rng.standard_normal((120, 16))
    x = np.vstack([x, x[:30] + 0.05 * rng.standard_normal((30, 16)), np.repeat(x[:1], 20, axis=0), np.zeros((1, 16))])
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    return rows + [(500, None), (501, [float("nan")] * 16), (502, [1.0, None]), (503, [])]


def test_near_vectors_match_brute_force(spark):
    rows = made_vectors()
    x = np.array([v for i, v in rows if i < 170])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    got = {r.vec_id: r for r in vector_duplicates.group_near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert len(got) == len(rows)
    for i in range(170):
        assert got[i].n_links == linked[i].sum() - 1
        assert got[i].component_id <= np.flatnonzero(linked[i])[0]
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in (170, 500, 501, 502, 503))


def test_top_matches_match_brute_force(spark):
    frame = spark.createDataFrame(made_vectors(), "vec_id long, embedding array<double>")
    vectors = frame.select("vec_id", vector_search.integer_vector().alias("vector"))
    got = vector_search.top_matches(vectors, F.col("vec_id") % 20 == 0, k=7).collect()
    known = {i: np.floor(np.array(v) * 1024).astype(int) for i, v in made_vectors() if i <= 170}
    want = set()
    for q in range(0, 171, 20):
        best = sorted((-int(known[q] @ v), i) for i, v in known.items() if i != q)[:7]
        want |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)}
    assert {tuple(r) for r in got if r.query_id < 500} == want


def test_url_rules_hold_for_their_interval_only(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    log = [("bad.example.com", "block", "spam", day(5)), ("bad.example.com", "remove", None, day(10)),
           ("example.org", "block", "ads", day(1)), ("www.example.org/ok/", "allow", "news", day(1)), (None, "block", "x", day(1))]
    seen = [("http://BAD.example.com/x", day(4)), ("http://bad.example.com/x", day(5)), ("https://a.bad.example.com:80/", day(9)),
            ("http://bad.example.com/x", day(10)), ("http://www.example.org/ok/page", day(3)), ("http://www.example.org/no", day(3)),
            ("not a url", day(3)), (None, day(3)), ("http://example.org", None), ("http://www.example.org/no", day(3))]
    got = url_filters.filter_urls(spark.createDataFrame(seen, "url string, fetched_at timestamp"),
                                  spark.createDataFrame(log, "rule string, action string, category string, changed_at timestamp"))
    blocked = Counter((r.url, r.fetched_at.day) for r in got.collect() if r.blocked)
    assert blocked == {("http://bad.example.com/x", 5): 1, ("https://a.bad.example.com:80/", 9): 1,
                       ("http://www.example.org/no", 3): 2}
    assert got.count() == len(seen)


def test_url_rules_hold_for_folders_at_any_depth(spark):
    folder = "example.com/" + "".join(f"f{i}/" for i in range(30))
    seen = [(f"http://{folder}page", dt.datetime(2024, 1, 2)), ("http://example.com/f0/page", dt.datetime(2024, 1, 2))]
    got = url_filters.filter_urls(
        spark.createDataFrame(seen, "url string, fetched_at timestamp"),
        spark.createDataFrame([(folder, "block", "spam", dt.datetime(2024, 1, 1))],
                              "rule string, action string, category string, changed_at timestamp"))
    assert {r.url: r.rule for r in got.collect() if r.blocked} == {seen[0][0]: folder}


def test_derived_records_refer_to_their_response(spark):
    page = b"<html lang=en><title>A &amp; B</title><script>no()</script><p>One<br>two <a href='/x'>three</a></html>"
    rows = [("<urn:1>", "http://h.example/p", "2024-01-01T00:00:00Z", "HTTP/1.1 200 OK\r\nX-A: b", page, None),
            ("<urn:2>", None, None, None, b"", "sha1:GIVEN"), (None, "u", None, None, page, None), ("<urn:3>", "u", None, None, None, None)]
    frame = spark.createDataFrame(rows, "record_id string, target_uri string, warc_date string, http_headers string, "
                                        "payload binary, payload_digest string")
    got = {(r.refers_to, r.record_type): r for r in warc_derivatives.derive_records(frame).collect()}
    assert set(got) == {(a, b) for a in ("<urn:1>", "<urn:2>") for b in ("metadata", "conversion")}
    text, about = got["<urn:1>", "conversion"], got["<urn:1>", "metadata"]
    assert bytes(text.block).decode() == "A & B\nOne\ntwo three"
    assert text.refers_to_digest == warc_derivatives.digest(page)
    assert b"outlink: http://h.example/x L/a/@href" in bytes(about.block)
    head, block = bytes(text.record).split(b"\r\n\r\n", 1)
    assert b"WARC-Refers-To: <urn:1>" in head and b"WARC-Source-Header: X-A: b" in head
    assert block == bytes(text.block) + b"\r\n\r\n"
    assert got["<urn:2>", "metadata"].refers_to_digest == "sha1:GIVEN"


RESPONSES = ("record_id string, target_uri string, warc_date string, http_headers string, payload binary, "
             "payload_digest string")


def test_derived_records_unpack_bodies_and_skip_images(spark):
    page = "<title>Café</title><p>One<p>two".encode()
    packed = gzip.compress(page[:20]) + gzip.compress(page[20:])
    chunked = b"".join(b"%x;n=1\r\n%s\r\n" % (len(part), part) for part in (packed[:30], packed[30:])) + b"0\r\n\r\n"
    raw = zlib.compressobj(wbits=-15)
    image = b"\x89PNG\r\n\x1a\n\0\0<p>"
    made = {"packed": ("Content-Type: text/html\r\nContent-Encoding: gzip", packed),
            "chunked": ("content-type: text/html\r\nTransfer-Encoding: chunked\r\nContent-Encoding: x-gzip", chunked),
            "deflate": ("Content-Encoding: deflate", raw.compress(page) + raw.flush()),
            "unpacked before": ("Content-Encoding: gzip\r\nTransfer-Encoding: chunked", page),
            "plain": ("Content-Type: text/plain; charset=latin-1", b"a <b  caf\xe9\n\n c"),
            "image": ("Content-Type: image/png", image), "unnamed image": (None, image),
            "other coding": ("Content-Type: text/html\r\nContent-Encoding: br", b"\x0b\x02"), "no text set": (
                "Content-Type: text/html; charset=hex", page)}
    frame = spark.createDataFrame([(k, "http://h.example/", None, h, b, None) for k, (h, b) in made.items()], RESPONSES)
    got = {(r.refers_to, r.record_type): bytes(r.block).decode() for r in warc_derivatives.derive_records(frame).collect()}
    assert {k for k, kind in got if kind == "metadata"} == set(made)
    assert {k: text for (k, kind), text in got.items() if kind == "conversion"} == {
        **dict.fromkeys(("packed", "chunked", "deflate", "unpacked before", "no text set"), "Café\nOne\ntwo"),
        "plain": "a <b café\nc"}
    assert got["image", "metadata"] == "content-type: image/png\r\n"


def test_broken_pages_are_read_once(spark):
    # Deliberately broken: a megabyte of tags that never end, and a reference with too many digits.
    pages = [part * (1_000_000 // len(part)) for part in (
        "<a ", "<p ", "<title ", "<html ", "<a href=", "<!-- ", "<script ", "</", "&#", " href ", "<a href = ' ", "< ")]
    pages.append("<p>&#" + "1" * 5000 + ";x")
    start = time.monotonic()
    for page in pages:
        list(warc_derivatives._blocks("http://h.example/", "", page.encode()))
    assert time.monotonic() - start < len(pages)
    assert warc_derivatives.plain_text(pages[-1]) == "\ufffdx"


def test_url_rules_for_a_whole_host_and_for_ipv6(spark):
    at, seen = dt.datetime(2024, 1, 2), {
        "http://example.com": "example.com/", "http://example.com/a?b": "example.com/", "http://www.example.com/a": None,
        "http://[2001:db8::1]:80/x": "[2001:db8::1]", "http://[2001:db8::2]/x": None}
    rules = [(rule, "block", "x", dt.datetime(2024, 1, 1)) for rule in ("example.com/", "[2001:DB8::1]")]
    captures = spark.createDataFrame([(url, at, 7) for url in seen], "url string, fetched_at timestamp, _best int")
    got = url_filters.filter_urls(captures, spark.createDataFrame(
        rules, "rule string, action string, category string, changed_at timestamp")).collect()
    assert {r.url: r.rule for r in got} == seen
    assert {r["_best"] for r in got} == {7}
    assert url_filters.filter_urls(captures.limit(0), spark.createDataFrame(
        [], "rule string, action string, category string, changed_at timestamp")).count() == 0


def test_filters_for_many_vectors_need_little_memory():
    import tracemalloc

    from jigger.llm.vector_duplicates import PASSED, ProductCode

    tracemalloc.start()
    code = ProductCode(64, 1_000_000, 0.3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6
    x = np.random.default_rng(1).standard_normal((2000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    code.margin = 0.0
    assert 0.5 * PASSED < len(code.decode(x)[0]) / len(x) < 2 * PASSED
