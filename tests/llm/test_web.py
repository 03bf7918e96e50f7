"""Web archives, URL filter and vector search on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import io
import struct

import numpy as np
import pytest
import zstandard

from scoreline.llm import impact_search, url_reputation, warc

PAGE = "<p>" + "hello world " * 20
PAGES = [(1, "https://a.example/x", PAGE), (2, None, PAGE), (3, "https://a.example/\r\ny", "short"), (4, "u", "short"),
         (5, "u", None), (6, "u", "é" * 300000), (7, "u", "é" * 300000), (None, "u", "lost"), (9, "u", "a\r\n\r\nb")]


def test_archives_give_back_every_page(spark, tmp_path):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, payload string").repartition(3)
    warc.write_archives(warc.plan_records(pages), str(tmp_path / "a"), "2026-01-01T00:00:00Z")
    found = {r.page_id: r for r in warc.read_archives(spark, str(tmp_path / "a")).collect()}
    assert len(found) == len(PAGES)
    for page, _, html in PAGES:
        data = (html or "").encode()
        row = found[page]
        first = {2: 1, 7: 6}.get(page)
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", first) if first else ("response", None))
        assert bytes(row.payload) == (b"" if first else data)
    warc.write_archives(warc.plan_records(pages.limit(0)), str(tmp_path / "b"), "2026-01-01T00:00:00Z")
    assert warc.read_archives(spark, str(tmp_path / "b")).count() == 0


def test_damaged_records_are_refused():
    page = {"id": 1, "url": "u", "payload": b"abc", "digest": hashlib.sha256(b"abc").hexdigest(), "refers_to": None}
    good = warc.record(page, "2026-01-01T00:00:00Z")
    assert warc.parse(good)["payload"] == b"abc"
    for bad in (good[:-1], good.replace(b"abc", b"abd"), good.replace(b"abc", b"abcd")):
        with pytest.raises(ValueError):
            warc.parse(bad)
    with pytest.raises(ValueError):
        next(warc.frames(io.BytesIO(b"not an archive")))


def test_archives_of_other_writers_are_read(spark, tmp_path):
    """A made-up archive with a compressed dictionary, old headers and records besides pages."""
    def made(kind: str, block: bytes, *more: str, version: str = "1.0") -> bytes:
        head = [f"WARC/{version}", f"warc-type:{kind}", "WARC-Record-ID: <urn:uuid:1>", f"content-length: {len(block)}", *more]
        return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    http = "Content-Type: application/http; msgtype=response"
    sha1 = "WARC-Payload-Digest: sha1:" + base64.b32encode(hashlib.sha1(b"hello").digest()).decode()
    page = b"HTTP/1.1 200 OK\r\nX-Note: a\r\n\r\nhello"
    records = [made("warcinfo", b"software: x\r\n"), made("request", b"GET / HTTP/1.1\r\n\r\n", http.replace("response", "request")),
               made("response", page, http, sha1, "WARC-Target-URI: http://a.example/", " b"), made("revisit", page[:-5], http, sha1, version="1.1")]
    words = zstandard.train_dictionary(2048, [f"record {i} of {i * 7} made for the test".encode() * 5 for i in range(500)])
    for name, learned in (("with", words), ("without", None)):
        pack = zstandard.ZstdCompressor(dict_data=learned)
        shown = zstandard.compress(words.as_bytes()) if learned else b""
        lead = struct.pack("<II", warc.DICTIONARY_FRAME, len(shown)) + shown if learned else b""
        (tmp_path / f"{name}.warc.zst").write_bytes(lead + b"".join(pack.compress(r) for r in records))
        spark.createDataFrame([(str(tmp_path / f"{name}.warc.zst"), 4)], "file string, records long").write.parquet(str(tmp_path / name / "files"))
        found = {r.record_type: r for r in warc.read_archives(spark, str(tmp_path / name)).collect()}
        assert len(found) == 4 and bytes(found["warcinfo"].payload) == b"software: x\r\n"
        assert (bytes(found["response"].payload), found["response"].url, found["response"].page_id) == (b"hello", "http://a.example/ b", None)
        assert found["response"].payload_digest == hashlib.sha256(b"hello").hexdigest() and found["revisit"].payload_bytes is None
    with pytest.raises(ValueError):
        warc.parse(made("response", page.replace(b"hello", b"jello"), http, sha1))


def test_urls_follow_the_longest_rule_or_their_host(spark):
    rules = {"net/": "block", "good.net/en/": "allow", "org/fr/": "allow"}
    rows = [("https://X.Good.net/en/1?q", "x.good.net", "/en/1", "good.net/en/", "allow"),
            ("http://good.net/de", "good.net", "/de", "net/", "block"), ("http://a.net/", "a.net", "/", "net/", "block"),
            ("http://internet/", "internet", "/", None, "allow"), ("//no", "", "", None, "allow"), (None, "", "", None, "allow"),
            ("x://h.org/fr/a#b", "h.org", "/fr/a", "org/fr/", "allow")]
    rows += [("http://bad.net/1", "bad.net", "/1", "net/", "block")] * 60 + [("http://bad.net", "bad.net", "", None, "block")]
    pages = spark.createDataFrame([(i, r[0], "x") for i, r in enumerate(rows)], "page_id long, url string, host string")
    found = sorted(url_reputation.judge_urls(pages, rules).collect())
    assert [tuple(r)[1:] for r in found] == [r[1:] for r in rows]
    assert url_reputation.judge_urls(pages.limit(0), rules).count() == 0


def test_small_hosts_lean_on_their_domain(spark):
    rows = [("a.bad.com", True)] * 50 + [("new.bad.com", False)] + [("a.fine.com", False)] * 50 + [("new.fine.com", False)]
    found = {r.host: r.rate for r in url_reputation.host_reputation(spark.createDataFrame(rows, "host string, bad boolean")).collect()}
    assert found["a.bad.com"] > 0.8 > found["new.bad.com"] > found["new.fine.com"] and found["a.fine.com"] < 0.2


def test_top_products_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(impact_search, "BLOCK_ROWS", 150)
    monkeypatch.setattr(impact_search, "QUERY_ROWS", 4)
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(600, 16)).astype(np.float32)
    vectors[300:340] = vectors[7]  # ties
    rows = [(i, [float(x) for x in v], 1) for i, v in enumerate(vectors)]
    odd = [(1000, None, 1), (1100, [None] * 16, 1), (1200, [float("nan")] * 16, 1), (1300, [float("inf")] * 16, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score int")
    found = impact_search.top_products(table.filter("vec_id % 100 = 0"), table, k=5).collect()
    whole = np.floor(1024 * vectors.astype(np.float64)).astype(np.int64)
    expected = []
    for q in range(0, 600, 100):
        scores = whole @ whole[q]
        order = [int(i) for i in np.lexsort((np.arange(600), -scores)) if i != q][:5]
        expected += [(q, rank + 1, i, int(scores[i])) for rank, i in enumerate(order)]
    assert sorted(map(tuple, found)) == expected
    few = impact_search.top_products(table.filter("vec_id = 0"), table.filter("vec_id < 3"), k=5)
    assert few.count() == 2 and impact_search.top_products(table.limit(0), table).count() == 0
