"""Artists stored twice, and recommendations with a very common track, on rows made up for the tests."""

import random

from setlist.operators.recommend import duplicate_artists, missing_members


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_duplicates_equal_all_pairs(spark):
    rng = random.Random(2)
    names = ["The Örange Trees", "the  orange trees", "Thy Örange Treez", "Orange Tree\n", "Nil", "nil ", "Nils", None, " ", "Sea of Glass", "Sea of Grass", "音楽の人々たち", "音楽の人々達たち"]
    artists = [(f"a{k:03}", rng.choice(names)) for k in range(90)]
    bridge = [(a, t, 1) for a, _ in artists for t in {"Intro", rng.choice(["INTRO ", "One", "Two  songs"]), rng.choice(["two songs", None, "\t", "Three"])}]
    rows = spark.createDataFrame(artists, "artist_id string, artist_name string"), spark.createDataFrame(bridge, "track_artist_id string, track_name string, n int")

    def plain(s):
        return " ".join((s or "").lower().split())

    titles = {a: {plain(t) for b, t, _ in bridge if a == b and plain(t)} for a, _ in artists}
    want = set()
    for a, x in artists:
        for b, y in artists:
            x, y = plain(x), plain(y)
            if a < b and x and y and titles[a] & titles[b] and 5 * (d := edits(x, y)) <= max(len(x), len(y)):
                want.add((a, b, d, len(titles[a] & titles[b])))
    for holders in (1_000, 7):  # the artists of a title in one task, and in many
        assert {tuple(r) for r in duplicate_artists(*rows, holders).collect()} == want
    assert {w[2] for w in want} >= {0, 1, 2}


def test_recommendations_with_a_track_of_every_playlist(spark):
    rng = random.Random(4)
    sets = {f"p{k:02}": {"hit", *rng.sample([f"t{n}" for n in range(25)], rng.randint(0, 9))} for k in range(40)}
    rows = [(p, t) for p, s in sets.items() for t in s]
    got = {(r.set_id, r.rank): (r.member, r.score) for r in missing_members(spark.createDataFrame(rows, "set_id string, member string"), 4, holders=7).collect()}
    want = {}
    for p, s in sets.items():
        score = {}
        for q, o in sets.items():
            for t in o - s:
                score[t] = score.get(t, 0) + 1000 * len(s & o) // len(s | o)
        best = sorted((-n, t) for t, n in score.items() if n)[:4]
        want |= {(p, k): (t, -n) for k, (n, t) in enumerate(best, 1)}
    assert got == want
