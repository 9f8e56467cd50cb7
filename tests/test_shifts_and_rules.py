"""Popularity shifts and genre rules against plain Python, on rows made up for the tests."""

import datetime as dt
import random
from fractions import Fraction
from itertools import combinations

import pytest

from setlist.operators import analytics


def test_shifts_equal_all_splits(spark):
    rng, day = random.Random(9), dt.date(2025, 1, 1)
    series = {f"t{k}": [rng.choice([10, 10, 40, rng.randint(0, 100)]) for _ in range(rng.randint(4, 12))] for k in range(80)}
    series |= {"flat": [5] * 9, "step": [1] * 4 + [9] * 5, "tie": [0, 9, 0, 0, 9, 0]}
    rows = [(t, day + dt.timedelta(days=2 * i), v) for t, s in series.items() for i, v in enumerate(s)] + [("gap", day, None)]
    got = {r.track_id: r for r in analytics.popularity_shifts(spark.createDataFrame(rows, "track_id string, date date, track_popularity int")).collect()}

    def spread(values):
        mean = Fraction(sum(values), len(values))
        return sum((v - mean) ** 2 for v in values)

    want = {}
    for t, s in series.items():
        cuts = [(spread(s[:k]) + spread(s[k:]), k) for k in range(3, len(s) - 2)]
        if cuts and Fraction(sum(s[: min(cuts)[1]]), min(cuts)[1]) != Fraction(sum(s[min(cuts)[1] :]), len(s) - min(cuts)[1]):
            want[t] = min(cuts)
    assert got.keys() == want.keys() and "flat" not in got and got["step"].clarity == 1
    for t, (left, k) in want.items():
        s, r = series[t], got[t]
        assert r.shift_date == day + dt.timedelta(days=2 * k)
        assert (r.avg_before, r.avg_after) == pytest.approx((sum(s[:k]) / k, sum(s[k:]) / (len(s) - k)))
        assert r.shift == pytest.approx(r.avg_after - r.avg_before) and r.clarity == pytest.approx(float(1 - left / spread(s)))


def test_rules_equal_all_sets_of_genres(spark):
    rng = random.Random(5)
    held = {f"a{k}": {g for g in ("pop", "rock", "indie", "metal", "jazz") if rng.random() < 0.45} for k in range(60)}
    rows = [(a, g) for a, genres in held.items() for g in genres] * 2
    seed = spark.createDataFrame([("p", "rock", "Loud"), ("q", "rock", "Guitars"), ("q", "rock", None), ("q", None, "x"), ("q", "Jazz", "y")], "playlist_id string, track_genre string, genre_category string")
    got = {(tuple(r.genres), r.implied_genre): (r.artists, r.confidence, r.lift, r.categories) for r in analytics.genre_rules(spark.createDataFrame(rows, "artist_id string, artist_genre string"), seed).collect()}
    artists, want = [g for g in held.values() if g], {}
    for size in range(1, 5):
        for genres in combinations(sorted({"pop", "rock", "indie", "metal", "jazz"}), size):
            base = [g for g in artists if g.issuperset(genres)]
            for implied in {"pop", "rock", "indie", "metal", "jazz"} - set(genres):
                n = sum(implied in g for g in base)
                if n >= 3 and n / len(base) >= 0.3:
                    lift = n / len(base) / (sum(implied in g for g in artists) / len(artists))
                    want[genres, implied] = (n, pytest.approx(n / len(base)), pytest.approx(lift), ["Guitars", "Loud"] if implied == "rock" else [])
    assert got == want and len(want) > 20
    assert analytics.genre_rules(spark.createDataFrame([], "artist_id string, artist_genre string"), seed).count() == 0
