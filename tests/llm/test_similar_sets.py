"""Similar documents against all pairs, also in large groups of short texts. All texts are made up for the tests."""

import random

import numpy as np
import pytest

from setlist.llm import neighbourhoods
from setlist.llm.near_duplicates import matrix_groups, near_duplicate_groups
from setlist.llm.ngram_join import similar_documents, tree_groups


def plain_groups(sets, percent=80):
    """The smallest index reached from each set, by trying all pairs."""
    up = list(range(len(sets)))

    def top(i):
        while up[i] != i:
            i = up[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((top(i), top(j)))
                up[high] = low
    return [top(i) for i in range(len(sets))]


def shingles(text, words=5):
    w = (text or "").lower().split()
    return {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()


@pytest.mark.parametrize("compare", [matrix_groups, tree_groups])
def test_sets_equal_all_pairs(compare):
    rng = random.Random(4)
    for _ in range(300):
        base = [set(rng.sample(range(60), rng.randint(1, 25))) for _ in range(3)]
        sets = [rng.choice(base) ^ set(rng.sample(range(60), rng.randint(0, 4))) or {1} for _ in range(rng.randint(1, 25))]
        arrays = [np.array(sorted(s), np.uint64) for s in sets]
        assert compare(arrays, np.array([len(s) for s in sets]), 80).tolist() == plain_groups(sets)


@pytest.mark.parametrize("find", [similar_documents, near_duplicate_groups])
@pytest.mark.parametrize("block", [150_000, 600])  # all in one task, and areas cut into many blocks
def test_groups_equal_all_pairs(spark, monkeypatch, find, block):
    monkeypatch.setattr(neighbourhoods, "BLOCK_SHINGLES", block)
    monkeypatch.setattr(neighbourhoods, "BLOCK_SETS", block // 75)
    rng = random.Random(6)
    order = "dear customer thank you for the order number {} of this week which we sent to your home today by post"
    forms = [order, order.replace("thank you for", "we have got"), order.replace("today by post", "at last by train")]
    texts = [rng.choice(forms).format(k if k % 3 else "one") for k in range(260)]
    for _ in range(30):
        words = rng.choices("abcdefghijklmnop", k=60)
        texts += [" ".join(words), " ".join([*words[:50], "x", *words[51:]]), " ".join(words[:40] + order.split()[:12])]
    texts += [None, "", " \n", "two words", "Two  words", "other words", "same " * 40]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, node int")
    sets = [shingles(t) for t in texts]
    want = [(i, len(sets[i]), g) for i, g in enumerate(plain_groups(sets))]
    got = sorted(tuple(r)[:3] for r in find(docs).collect())
    assert got == want and 3 < len({w[2] for w in want}) < len(want) - 100


def test_repeated_and_missing_ids(spark):
    a, b = "one two three four five six seven", "eight nine ten eleven twelve thirteen"
    rows = [(5, a), (5, a), (5, b), (2, b), (9, a), (None, a), (7, "something else entirely")]
    got = sorted(((r.doc_id or 0), r.component_id) for r in similar_documents(spark.createDataFrame(rows, "doc_id int, text string")).collect())
    assert got == [(0, None), (2, 2), (5, 2), (5, 2), (5, 2), (7, 7), (9, 2)]
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
