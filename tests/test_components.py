"""Connected components against a union-find, on shapes that are hard for label passing."""

import random

from setlist.operators import analytics
from setlist.operators.components import component_labels


def _union_find(edges):
    up = {}

    def top(x):
        while up.setdefault(x, x) != x:
            x = up[x]
        return x

    for a, b in edges:
        a, b = top(a), top(b)
        up[max(a, b)] = min(a, b)
    return {x: top(x) for x in list(up)}


def test_long_chain_star_and_random_graph(spark):
    rng = random.Random(5)
    chain = [(i, i + 1) for i in range(1500)]
    rng.shuffle(chain)
    star = [(5000, 5000 + i) for i in range(1, 300)]
    loose = [(rng.randrange(10_000, 10_400), rng.randrange(10_000, 10_400)) for _ in range(250)]
    edges = chain + star + [(a, b) for a, b in loose if a != b]
    got = component_labels(spark.createDataFrame(edges + [(7, 7), (None, 3)], "src long, dst long"))
    rows = [(r.v, r.label) for r in got.collect()]
    assert len(rows) == len(set(rows)) and dict(rows) == _union_find(edges)


def test_no_edges(spark):
    assert component_labels(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_artists_joined_over_a_long_chain_of_tracks(spark):
    """Each track joins two artists, so the first and last artist are 1,200 tracks apart."""
    rows = [(f"t{i:05d}", f"a{i + k:05d}") for i in range(1200) for k in (0, 1)] + [("solo", "z")]
    got = analytics.collaboration_components(spark.createDataFrame(rows, "track_id string, track_artist_id string"))
    assert {tuple(r) for r in got.select("component_id", "component_size").distinct().collect()} == {
        ("a00000", 1201),
        ("z", 1),
    }
