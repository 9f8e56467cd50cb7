"""Insight operators against brute-force answers on small built inputs, and quality bars on the real tables."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from setlist.operators import analytics, learning
from setlist.plans import insights
from setlist.plans.models import genre_seed, warehouse_tables


def _sets(n_sets=40, universe=60, seed=3):
    rnd = random.Random(seed)
    base = [set(rnd.sample(range(universe), rnd.randint(1, 12))) for _ in range(n_sets // 2)]
    sets = {}
    for i, s in enumerate(base):
        sets[f"s{i:03d}"] = s
        t = set(s)
        for _ in range(rnd.randint(0, 3)):
            t.symmetric_difference_update({rnd.randrange(universe)})
        if t:
            sets[f"t{i:03d}"] = t
    sets["dup_a"] = {1, 2, 3}
    sets["dup_b"] = {1, 2, 3}
    sets["single"] = {999}
    return sets


def _brute(sets, t):
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        inter = len(sets[a] & sets[b])
        j = inter / len(sets[a] | sets[b])
        if j >= t:
            out[(a, b)] = (inter, j)
    return out


def _members(spark, sets):
    rows = [(k, f"m{v}") for k, s in sets.items() for v in s]
    return spark.createDataFrame(rows, "set_id string, member string")


def test_similar_sets_matches_brute_force(spark):
    sets = _sets()
    got = {(r["a"], r["b"]): (r["shared"], r["jaccard"]) for r in analytics.similar_sets(_members(spark, sets), 0.5).collect()}
    want = _brute(sets, 0.5)
    assert set(got) == set(want)
    for k, (shared, j) in want.items():
        assert got[k][0] == shared and abs(got[k][1] - j) < 1e-12


def test_minhash_pairs_are_exact_and_recall_high(spark):
    sets = _sets(n_sets=80, seed=5)
    got = {(r["a"], r["b"]): r["jaccard"] for r in analytics.minhash_similar_sets(_members(spark, sets), 0.5).collect()}
    exact = _brute(sets, 0.0)
    for k, j in got.items():
        assert abs(j - exact[k][1]) <= 0.1 and exact[k][1] >= 0.4
    strong = [k for k, (_, j) in exact.items() if j >= 0.6]
    assert strong and sum(k in got for k in strong) >= 0.9 * len(strong)


def test_components_match_union_find(spark):
    rnd = random.Random(1)
    rows = []
    for t in range(60):
        for a in rnd.sample(range(40), rnd.randint(1, 3)):
            rows.append((f"T{t}", f"A{a:02d}"))
    rows.append(("T_alone", "Z_alone"))
    rows.append(("T_null", None))
    bridge = spark.createDataFrame(rows, "track_id string, track_artist_id string")
    got = {r["artist_id"]: (r["component_id"], r["component_size"]) for r in analytics.collaboration_components(bridge).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_track = {}
    for t, a in rows:
        if a is not None:
            by_track.setdefault(t, []).append(a)
            find(a)
    for arts in by_track.values():
        for a in arts[1:]:
            ra, rb = find(arts[0]), find(a)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for a in parent:
        comps.setdefault(find(a), []).append(a)
    want = {a: (min(m), len(m)) for m in comps.values() for a in m}
    assert got == want


def test_genre_pairs_brute_force(spark):
    rows = [("A1", "rock"), ("A1", "pop"), ("A1", "rock"), ("A1", None), ("A2", "pop"), ("A2", "rock"), ("A2", "jazz"), ("A3", "jazz")]
    df = spark.createDataFrame(rows, "artist_id string, artist_genre string")
    got = {(r["genre_a"], r["genre_b"]): r["artists"] for r in analytics.genre_pairs(df).collect()}
    assert got == {("pop", "rock"): 2, ("jazz", "pop"): 1, ("jazz", "rock"): 1}


def test_quantiles_within_rank_tolerance(spark):
    facts = warehouse_tables(spark, data_dir("sf0.01"))["fact_track_popularity"]
    got = {r["date"]: r for r in analytics.popularity_quantiles(facts).collect()}
    values = {}
    for r in facts.where("track_popularity is not null").collect():
        values.setdefault(r["date"], []).append(r["track_popularity"])
    for d, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[d]["rows"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[d][col]
            below = sum(x < v for x in vs) / n
            at_or_below = sum(x <= v for x in vs) / n
            assert below <= q + 0.01 and at_or_below >= q - 0.01


def test_distinct_tracks_per_genre_close_to_exact(spark):
    wh = warehouse_tables(spark, data_dir("sf0.01"))
    got = {r["genre"]: r["approx_tracks"] for r in analytics.distinct_tracks_per_genre(wh["dim_artist_genres"], wh["dim_track_artists"]).collect()}
    exact = {
        r["genre"]: r["n"]
        for r in wh["dim_artist_genres"].where("artist_genre is not null")
        .join(wh["dim_track_artists"].withColumnRenamed("track_artist_id", "artist_id"), "artist_id")
        .groupBy(F.col("artist_genre").alias("genre"))
        .agg(F.count_distinct("track_id").alias("n"))
        .collect()
    }
    assert set(got) == set(exact)
    for g, n in exact.items():
        assert got[g] == n if n < 100 else abs(got[g] - n) <= 0.05 * n


def test_genre_suggestions_beat_most_frequent_on_held_out_seed(spark):
    seed = genre_seed(spark, data_dir("sf0.01")).where("track_genre is not null and genre_category is not null").distinct()
    held = seed.where(F.abs(F.xxhash64("playlist_id", "track_genre")) % 10 == 0)
    train = seed.join(held.select("playlist_id", "track_genre"), ["playlist_id", "track_genre"], "left_anti")
    truth = held.groupBy("playlist_id", "track_genre").agg(F.collect_set("genre_category").alias("ok"))
    ours = learning.suggest_categories(train, held).join(truth, ["playlist_id", "track_genre"])
    base = learning.most_frequent_category(train, held).join(truth, ["playlist_id", "track_genre"])
    hit = F.array_contains("ok", F.col("suggested_category")).cast("int")
    ours_acc = ours.agg(F.avg(F.coalesce(hit, F.lit(0)))).first()[0]
    base_acc = base.agg(F.avg(F.coalesce(hit, F.lit(0)))).first()[0]
    assert ours_acc >= base_acc


def test_top_tracks_and_trend(spark):
    root = data_dir("sf0.001")
    tracks = warehouse_tables(spark, root)["dim_tracks"]
    got = analytics.top_tracks(tracks, 3).collect()
    rows = [r for r in tracks.collect() if r["playlist_id"] is not None and r["track_popularity"] is not None]
    want = []
    for p in {r["playlist_id"] for r in rows}:
        ranked = sorted((r for r in rows if r["playlist_id"] == p), key=lambda r: (-r["track_popularity"], r["track_id"]))[:3]
        want += [(p, i + 1, r["track_id"]) for i, r in enumerate(ranked)]
    assert sorted((r["playlist_id"], r["rank"], r["track_id"]) for r in got) == sorted(want)


@pytest.mark.parametrize(
    ("name", "key"),
    [
        ("playlist_track_churn", ["playlist_id", "ds"]),
        ("playlist_daily_changes", ["playlist_id", "date"]),
        ("genre_seed_coverage", ["playlist_id"]),
        ("artist_playlist_reach", ["track_artist_id"]),
        ("daily_genre_mix_history", ["ds", "playlist_id", "genre_category"]),
        ("track_popularity_trend", ["track_id"]),
        ("artist_follower_growth", ["artist_id"]),
        ("artist_genre_clusters", ["artist_id"]),
    ],
)
def test_insights_have_one_row_per_key_on_odd_rows(spark, name, key):
    found = [tuple(r) for r in getattr(insights, name)(spark, data_dir("odd")).select(*key).collect()]
    assert found and len(set(found)) == len(found)


def test_genre_clusters_group_similar_artists(spark):
    import itertools

    wh = warehouse_tables(spark, data_dir("sf0.01"))
    genres = {}
    for r in wh["dim_artist_genres"].where("artist_genre is not null").collect():
        genres.setdefault(r["artist_id"], set()).add(r["artist_genre"].strip().lower())
    clusters = {r["artist_id"]: r["cluster_id"] for r in learning.artist_clusters(wh["dim_artist_genres"]).collect()}
    assert set(clusters) == set(genres)

    def jac(a, b):
        return len(genres[a] & genres[b]) / len(genres[a] | genres[b])

    pairs = list(itertools.combinations(sorted(genres), 2))
    within = [jac(a, b) for a, b in pairs if clusters[a] == clusters[b]]
    overall = [jac(a, b) for a, b in pairs]
    assert within and sum(within) / len(within) > 2 * sum(overall) / len(overall)
