"""Periodic runs and spelling variants against plain searches. All texts are made up for the tests."""

import random
from collections import Counter

import numpy as np
import pytest

from setlist.llm import meetings, spelling
from setlist.llm.hashing import mix
from setlist.llm.periodic_runs import collapse_runs, periodic_runs, run_digests, squared_distances
from setlist.llm.spelling import one_edit_apart, spelling_variants


def plain_runs(words):
    """Every run, by trying all periods at all places."""
    n, found = len(words), {}
    for q in range(1, n // 3 + 1):
        i = 0
        while i + q < n:
            start = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(24, 3 * q) and i > start:
                found.setdefault((start, i + q), q)
            i += 1
    return sorted((a, b - a, q) for (a, b), q in found.items())


def test_squared_distances_are_exact():
    rng = np.random.default_rng(3)
    blocks, windows = rng.integers(0, 998_244_353, (5, 16)), rng.integers(0, 998_244_353, (5, 32))
    windows[2, 9:25] = blocks[2]
    got = squared_distances(blocks.astype(np.uint64), windows.astype(np.uint64))
    for r in range(5):
        want = [sum((int(b) - int(w)) ** 2 for b, w in zip(blocks[r], windows[r, at : at + 16])) % 998_244_353 for at in range(17)]
        assert got[r].tolist() == want
    assert got[2, 9] == 0


def test_runs_equal_a_plain_search():
    rng = random.Random(5)
    for _ in range(400):
        letters, words = rng.choice([1, 2, 3, 40]), []
        for _ in range(rng.randint(1, 6)):
            phrase = [rng.randrange(letters) for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 31, 33]))]
            words += (phrase * 6)[: rng.randint(1, 150)] + [rng.randrange(letters) for _ in range(rng.randint(0, 3))]
        assert periodic_runs(mix(np.array(words, np.uint64))) == plain_runs(words), words


def test_long_texts_of_one_phrase_take_little_time():
    for period in (1, 300):
        assert periodic_runs(np.tile(np.arange(period, dtype=np.uint64), 60_000 // period)) == [(0, 60_000, period)]


def test_collapsed_texts(spark):
    rows = [
        (1, "so " + "buy now " * 12 + "or not", 0),
        (1, "so " + "buy now " * 12 + "or not", 0),
        (2, None, 0),
        (3, " \n", 0),
        (None, "ha " * 23, 0),
        (4, "ha\t" * 24, 0),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = sorted(((r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(docs).collect()))
    once = (1, [(1, 24, 2)], "so buy now or not")
    assert got == [(0, [], "ha " * 22 + "ha"), once, once, (2, [], ""), (3, [], ""), (4, [(0, 24, 1)], "ha")]
    top = {r.doc_id: (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in run_digests(docs).collect()}
    assert top[1] == (1, 1, 24, 2, 12_000) and top[2] == (0, None, None, None, None)
    assert collapse_runs(docs.limit(0)).count() == 0


def test_shorter_runs_are_refused():
    with pytest.raises(ValueError):
        periodic_runs(np.zeros(30, np.uint64), min_words=10)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_scan_equals_the_full_edit_matrix():
    rng = random.Random(1)
    for _ in range(60):
        words = sorted({"".join(rng.choices("abé"[: rng.choice([1, 2, 3])], k=rng.randint(1, 7))) for _ in range(60)})
        for word in rng.sample(words, min(8, len(words))):
            want = [k for k, other in enumerate(words) if edits(word, other) == 1]
            assert one_edit_apart(word, words, 0, len(words)) == want


@pytest.mark.parametrize("block", [20_000, 30])  # one list for each half, and halves cut into many blocks
def test_variants_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    rng = random.Random(2)
    words = {"".join(rng.choices("abÀ", k=rng.randint(6, 8))): rng.choice([5, 6, 30, 31, 160, 900]) for _ in range(250)}
    words |= {"aaaaaa": 900, "aaaaaaa": 900, "rarely": 4, "short": 99}
    texts = [(" ".join([w] * n), 1) for w, n in words.items()] + [(None, 1), ("", 1), ("--12 Aaaaaa, ", 1)]
    docs = spark.createDataFrame(texts, "text string, word int")
    n = Counter(words) + Counter({"aaaaaa": 1})
    n = {w: c for w, c in n.items() if c >= 5 and len(w) >= 6}
    near = {w: [o for o in n if abs(len(o) - len(w)) < 2 and edits(w, o) == 1] for w in n}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-n[o], o), default=None)
        form[w] = best if best and n[best] >= 5 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    want = sorted((w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n)
    assert sorted(map(tuple, spelling_variants(docs).collect())) == want
    assert len({r[2] for r in want}) < len(want) and any(r[1] and r[1] != r[2] for r in want)


def test_variants_of_nothing(spark):
    assert spelling_variants(spark.createDataFrame([(None,), ("a b",)], "text string")).count() == 0


def test_rows_of_an_area_meet_once(spark):
    rows = [(area, part, 1, f"{area}-{k}") for area, size in ((1, 3), (2, 7), (3, 40)) for k in range(size) for part in [k % 2 if area == 3 and k < 30 else None]]
    cells = meetings.dealt(spark.createDataFrame(rows, "area long, part long, weight int, name string"), 10)
    met, held = Counter(), {}
    for r in cells.collect():
        held.setdefault(tuple(r[c] for c in meetings.CELL), []).append(r)
    for cell in held.values():
        for i, a in enumerate(cell):
            for b in cell[:i]:
                if a.area == b.area and (a.side is None or a.side != b.side):
                    met[frozenset((a.name, b.name))] += 1
    known = {name: part for _, part, _, name in rows}
    want = {frozenset((a[3], b[3])) for a in rows for b in rows if a[0] == b[0] and a[3] != b[3] and (known[a[3]] is None or known[a[3]] != known[b[3]])}
    assert set(met) == want and set(met.values()) == {1}
