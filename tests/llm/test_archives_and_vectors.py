"""Archive conversion as a round trip and vector search against brute force."""

import gzip
import os
import random
from fractions import Fraction
from math import floor

from setlist.llm import vector_search, web_archives

V1 = "URL IP-address Archive-date Content-type Archive-length"
V2 = "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"


def _arc(version, fields, rows):
    more = "" if version == 1 else "200 - - 0 a.arc "
    about = f"{version} 0 test\n{fields}\n".encode()
    out = f"filedesc://a.arc 0.0.0.0 20200101000000 text/plain {more}{len(about)}\n".encode() + about + b"\n"
    for url, date, payload in rows:
        block = b"HTTP/1.1 200 OK\r\nX: 1\r\n\r\n" + payload
        out += f"{url} 192.0.2.1 {date} text/html {more}{len(block)}\n".encode() + block + b"\n"
    return gzip.compress(out)


def test_both_versions_convert_and_repeats_become_revisits(spark, scratch):
    os.makedirs(f"{scratch}/arc")
    long, odd = b"x" * 150, b"\xff\x00\r\n\r\nWARC/1.0\r\n" * 20
    first = [("http://a/ b", "20200101000002", long), ("http://b", "20200101000003", b"short"), ("http://c", "20200101000004", odd)]
    second = [("http://d", "20200101000001", long), ("http://e", "20200101000005", b"short"), ("http://f", "20200101000006", b"")]
    archives = {"IA-000123.arc.gz": _arc(1, V1, first), "crawl_2.arc": gzip.decompress(_arc(2, V2, second)), "_notes": b"none", ".list": b"none"}
    for name, data in archives.items():
        with open(f"{scratch}/arc/{name}", "wb") as f:
            f.write(data)
    web_archives.convert_arc(spark, f"{scratch}/arc", f"{scratch}/warc")
    got = {r.url: r for r in web_archives.read_warc(spark, f"{scratch}/warc").collect()}
    assert {u: r.payload_bytes for u, r in got.items()} == {"http://a/ b": None, "http://b": 5, "http://c": len(odd), "http://d": 150, "http://e": 5, "http://f": 0}
    assert got["http://a/ b"].record_type == "revisit" and got["http://a/ b"].refers_to == got["http://d"].record_id
    assert got["http://a/ b"].payload_digest == got["http://d"].payload_digest and got["http://c"].date == "2020-01-01T00:00:04Z"


def test_top_vectors_match_brute_force(spark, monkeypatch):
    rng = random.Random(6)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, rng.random()]) for _ in range(6)]) for i in range(400)]
    rows += [(1000, None), (1001, [0.1, None, 0.0, 0.0, 0.0, 0.0]), (1002, [float("nan")] * 6), (1003, [float("inf")] * 6), (1004, []), (0, rows[0][1])]
    monkeypatch.setattr(vector_search, "BLOCK", 150)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vector_search.top_inner_products(table, table.where("vec_id % 100 = 0"), 5).collect()
    whole = {i: [int(1024 * x // 1) for x in v] for i, v in rows[:400]}
    want = []
    for q in range(0, 400, 100):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == want


def test_large_components_take_part(spark, monkeypatch):
    rng = random.Random(7)
    rows = [(i, [rng.choice([-1, 1]) * rng.random() * 10.0 ** rng.choice([0, 3, 9, 12, 30]) for _ in range(3)]) for i in range(200)]
    rows += [(200, [1e308, 0.0, 1.0]), (201, [1.5e308, 0.0, 1.0]), (202, [0.5, 0.25, 0.0])]
    monkeypatch.setattr(vector_search, "BLOCK", 80)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vector_search.top_inner_products(table, table.where("vec_id % 50 = 0 or vec_id = 202"), 5).collect()
    whole = {i: [floor(Fraction(x) * 1024) for x in v] for i, v in rows}
    want = []
    for q in (0, 50, 100, 150, 200, 202):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, n, i, max(-(2**63) + 1, min(2**63 - 1, -s))) for n, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == want
