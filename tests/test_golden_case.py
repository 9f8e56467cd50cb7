"""One playlist day worked through every stage, with results derived by hand."""

import json

import pytest
from pyspark.sql import functions as F

from golden import empty_warehouse, frames
from setlist.operators import ingest, merge, normalize
from setlist.plans.landing import Landed
from setlist.plans.models import build_models
from setlist.schemas import SPECS


@pytest.fixture(scope="module")
def loaded(spark):
    pages, batches, seed = frames(spark)
    landed = Landed(spark, "", pages=pages, batches=batches)
    target = empty_warehouse(spark)
    tables = {name: merge.upsert(target[name], landed.flat[name], SPECS[name]).cache() for name in target}
    return landed, tables, seed


def test_documents_and_batches(loaded):
    landed, _, _ = loaded
    doc = ingest.stitched_documents(landed.docs).first()
    assert doc["total_number_of_requests"] == 3
    assert doc["n_items"] == 5
    assert [i["track"]["id"] for i in doc["items"]] == ["T1", "T2", "T3", "T4", "T1"]
    ids = ingest.playlist_artist_ids(landed.docs).orderBy("artist_rank").collect()
    assert [r["artist_id"] for r in ids] == ["AR1", "AR2", "AR3"]
    batches = ingest.artist_id_batches(ingest.playlist_artist_ids(landed.docs), size=2).orderBy("batch_no").collect()
    assert [r["ids"] for r in batches] == ["AR1,AR2", "AR3"]


def test_upsert_row_counts(loaded):
    _, tables, _ = loaded
    counts = {k: v.count() for k, v in tables.items()}
    assert counts == {
        "dim_playlists": 1,
        "fact_playlist_popularity_and_size": 1,
        "dim_tracks": 4,
        "dim_track_artists": 5,
        "fact_track_popularity": 4,
        "dim_artists": 3,
        "dim_artist_genres": 5,
        "fact_artist_popularity": 3,
    }


def test_last_occurrence_wins_and_json(loaded):
    _, tables, _ = loaded
    t = {r["track_id"]: r for r in tables["dim_tracks"].collect()}
    assert t["T1"]["track_added_to_playlist_at"].day == 5
    assert json.loads(t["T2"]["track_additional_artists"]) == {
        "2": {"track_artist_id": "AR2", "track_artist_name": "Bêta"}
    }
    assert json.loads(t["T1"]["track_additional_artists"]) == {}
    assert t["T3"]["track_name"] == "None"


def test_surrogate_key_example(spark, loaded):
    _, tables, seed = loaded
    models = build_models(tables, seed)
    row = models["stage_fact_track_popularity"].where(F.col("track_id") == "T1").first()
    assert row["table_id"] == "1a15b8d04f62668a8a9f8bac705a0e05"


def test_genre_models(spark, loaded):
    _, tables, seed = loaded
    m = build_models(tables, seed)
    assert m["track_genres"].count() == 11
    assert m["categorized_track_genres"].count() == 11
    counts = {r["track_genre"]: r["genre_count"] for r in m["playlist_genre_counts"].collect()}
    assert counts == {"rock": 4, "hard rock": 2, "indie rock": 2, "zydeco": 2, "(blank)": 1}
    view = {
        r["genre_category"]: (r["genre_category_count"], float(r["genre_category_pct"]), r["genre_category_sub_genres"])
        for r in m["playlist_genre_view"].collect()
    }
    assert view == {
        "rock": (6, 0.545, ["hard rock", "rock"]),
        "indie": (2, 0.182, ["indie rock"]),
        "(uncategorized)": (2, 0.182, ["zydeco"]),
        "(blank)": (1, 0.091, ["(blank)"]),
    }


def test_popularity_views_order(spark, loaded):
    _, tables, seed = loaded
    m = build_models(tables, seed)
    tracks = m["tracks_by_popularity"].orderBy("position").collect()
    assert [(r["track_name"], r["track_popularity"]) for r in tracks] == [
        ("Four", None),
        ('Two, "live"', 70),
        ("One", 50),
        ("None", 10),
    ]
    assert tracks[1]["genre_categories"] == ["(uncategorized)", "indie", "rock"]
    assert tracks[1]["genre_category_sub_genres"] == ["hard rock", "indie rock", "rock", "zydeco"]
    artists = m["artists_by_popularity"].orderBy("position").collect()
    assert [(r["artist_name"], r["genre_categories"]) for r in artists] == [
        ("Alpha", ["indie", "rock"]),
        ("Bêta", ["(uncategorized)", "rock"]),
        ("Gamma", ["(blank)"]),
    ]


def test_replay_is_idempotent(spark, loaded):
    landed, tables, _ = loaded
    for name, df in tables.items():
        again = merge.upsert(df, landed.flat[name], SPECS[name])
        assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_second_day(spark, loaded):
    from golden import ARTISTS, DAY, ITEMS, TS, batch_rows, pages_rows
    import datetime as dt

    landed, tables, seed = loaded
    day2 = DAY + dt.timedelta(days=1)
    items2 = [("T1", "One", ["AR1"], 55, "2025-08-05T10:00:00Z"), ITEMS[1], ITEMS[3]]
    artists2 = dict(ARTISTS)
    artists2["AR1"] = ("Alpha", ["rock"], 60)
    p2, b2, _ = frames(
        spark,
        pages=pages_rows(day=day2, ts=TS + dt.timedelta(days=1), items=items2),
        batches=batch_rows(day=day2, ts=TS + dt.timedelta(days=1), ids=("AR1", "AR2"), artists=artists2),
    )
    l2 = Landed(spark, "", pages=p2, batches=b2)
    t2 = {name: merge.upsert(tables[name], l2.flat[name], SPECS[name]) for name in tables}
    assert t2["dim_tracks"].count() == 4
    assert t2["dim_tracks"].where("track_id = 'T1'").first()["track_popularity"] == 55
    assert t2["dim_artist_genres"].count() == 5
    assert t2["fact_track_popularity"].count() == 7
    assert t2["fact_artist_popularity"].count() == 5
    v1 = {r["genre_category"]: r["genre_category_count"] for r in build_models(t2, seed)["playlist_genre_view"].collect()}
    assert v1 == {"rock": 6, "indie": 2, "(uncategorized)": 2, "(blank)": 1}


def test_playlist_scope_two_playlists(spark, loaded):
    from golden import pages_rows, batch_rows
    from setlist.operators import marts

    landed, tables, seed = loaded
    p2, b2, _ = frames(
        spark,
        pages=pages_rows(items=[("T5", "Five", ["AR1"], 20, "2025-08-06T10:00:00Z")], playlist="P2", name="Other"),
        batches=batch_rows(ids=("AR1",), playlist="P2"),
    )
    l2 = Landed(spark, "", pages=p2, batches=b2)
    t2 = {name: merge.upsert(tables[name], l2.flat[name], SPECS[name]) for name in tables}
    m = build_models(t2, seed)
    glob = {(r["playlist_name"], r["genre_category"]): r for r in m["playlist_genre_summary"].collect()}
    assert glob[("Road Mix", "(uncategorized)")]["genre_category_count"] == 4
    assert float(glob[("Road Mix", "(uncategorized)")]["genre_category_pct"]) == 0.308
    assert float(glob[("Other", "(uncategorized)")]["genre_category_pct"]) == 0.308
    assert float(glob[("Road Mix", "rock")]["genre_category_pct"]) == 0.462
    per = marts.genre_mix_by_playlist(m["categorized_track_genres"]).where("playlist_id = 'P2'").collect()
    assert [(r["genre_category"], r["genre_category_count"], float(r["genre_category_pct"])) for r in per] == [
        ("(uncategorized)", 2, 1.0)
    ]


def test_track_without_bridge_rows(spark, loaded):
    _, tables, seed = loaded
    t = dict(tables)
    t["dim_track_artists"] = tables["dim_track_artists"].where("track_id != 'T3'")
    tg = build_models(t, seed)["track_genres"].where("track_id = 'T3'").collect()
    assert [(r["track_artist_id"], r["track_genre"]) for r in tg] == [(None, "(blank)")]


def test_repeated_seed_key(spark, loaded):
    from golden import SEED
    from setlist.operators.quality import check_unique_and_not_null

    _, tables, _ = loaded
    seed2 = spark.createDataFrame(SEED + [("P1", "rock", "pop")], "playlist_id string, track_genre string, genre_category string")
    cat = build_models(tables, seed2)["categorized_track_genres"]
    assert cat.count() == 15
    res = {r["check_name"]: r["failures"] for r in check_unique_and_not_null(cat, "c", "table_id").collect()}
    assert res == {"unique": 4, "not_null": 0}


def test_quarantine_reasons(spark):
    from golden import pages_rows

    rows = pages_rows()
    # made-up faults: a null track, an empty artist list, a null artist entry, an error body
    t = rows[1]
    items = list(t[6][4])
    items[0] = (items[0][0], None)
    tr = items[1][1]
    items[1] = (items[1][0], (tr[0], tr[1], tr[2], tr[3], (tr[4][0], tr[4][1], [])))
    rows[1] = (*t[:6], (t[6][0], t[6][1], t[6][2], t[6][3], items), *t[7:])
    t = rows[2]
    it = t[6][4][0]
    tr = it[1]
    rows[2] = (*t[:6], (t[6][0], t[6][1], t[6][2], t[6][3], [(it[0], (tr[0], tr[1], tr[2], tr[3], (tr[4][0], tr[4][1], [None])))]), *t[7:])
    rows.append(("P1", None, None, None, None, None, None, rows[0][7], rows[0][8]))
    pages, batches, _ = frames(spark, pages=rows)
    landed = Landed(spark, "", pages=pages, batches=batches)
    q = ingest.quarantine(landed.pages, landed.docs, landed.adocs)
    assert sorted((r["reason"], r["position"]) for r in q.collect()) == sorted(
        [("error_body", None), ("null_track", 2), ("empty_artists", 3), ("null_artist", 4)]
    )
    assert normalize.flatten_dim_tracks(landed.docs).count() == 2


def test_playlist_scope_counts(spark, loaded):
    from golden import batch_rows, pages_rows
    from setlist.operators import marts

    _, tables, seed = loaded
    p2, b2, _ = frames(
        spark,
        pages=pages_rows(items=[("T5", "Five", ["AR1"], 20, "2025-08-06T10:00:00Z")], playlist="P2", name="Other"),
        batches=batch_rows(ids=("AR1",), playlist="P2"),
    )
    l2 = Landed(spark, "", pages=p2, batches=b2)
    t2 = {name: merge.upsert(tables[name], l2.flat[name], SPECS[name]) for name in tables}
    cat = build_models(t2, seed)["categorized_track_genres"]
    counts = marts.playlist_genre_counts(cat, F.current_timestamp(), scope="playlist")
    rows = {(r["playlist_id"], r["track_genre"]): (r["genre_category_count"], r["total_genres_count"]) for r in counts.collect()}
    assert rows[("P1", "rock")] == (6, 11)
    assert rows[("P2", "rock")] == (2, 2) and rows[("P2", "indie rock")] == (2, 2)
    summary = marts.playlist_genre_summary(marts.playlist_category_rollup(counts, F.current_timestamp()), F.current_timestamp())
    assert {float(r["genre_category_pct"]) for r in summary.where("playlist_name = 'Other'").collect()} == {1.0}


def test_change_audit_second_day(spark, loaded):
    import datetime as dt

    from golden import ARTISTS, DAY, ITEMS, TS, batch_rows, pages_rows

    _, tables, _ = loaded
    day2 = DAY + dt.timedelta(days=1)
    items2 = [("T1", "One", ["AR1"], 55, "2025-08-05T10:00:00Z"), ITEMS[1], ITEMS[3]]
    artists2 = dict(ARTISTS)
    artists2["AR1"] = ("Alpha", ["rock"], 60)
    p2, b2, _ = frames(
        spark,
        pages=pages_rows(day=day2, ts=TS + dt.timedelta(days=1), items=items2),
        batches=batch_rows(day=day2, ts=TS + dt.timedelta(days=1), ids=("AR1", "AR2"), artists=artists2),
    )
    l2 = Landed(spark, "", pages=p2, batches=b2)
    audit = merge.dimension_change_audit(tables, l2.flat)
    got = {(r["table_name"], r["key_text"]): (r["change"], r["changed_columns"]) for r in audit.collect()}
    assert got[("dim_tracks", "T1")] == ("update", ["track_popularity"])
    assert got[("dim_tracks", "T2")] == ("unchanged", [])
    assert got[("dim_artists", "AR1")] == ("update", ["artist_genres"])
    assert got[("dim_artists", "AR2")] == ("unchanged", [])
    assert got[("dim_playlists", "P1")] == ("update", ["playlist_total_tracks"])
    assert got[("dim_track_artists", "T1|AR1")] == ("unchanged", [])
    assert ("dim_tracks", "T3") not in got


def test_artist_batch_edges(spark):
    import golden
    from golden import pages_rows

    # made-up artists A00..A50, one per track, so a document lists n distinct album artists
    extra = {f"A{i:02d}": (f"Artist {i}", [], 1) for i in range(51)}
    golden.ARTISTS.update(extra)
    try:
        for n, sizes in ((0, []), (50, [50]), (51, [1, 50])):
            items = [(f"T{i}", f"t{i}", [f"A{i:02d}"], 1, "2025-08-01T10:00:00Z") for i in range(n)]
            pages, batches, _ = frames(spark, pages=pages_rows(items=items, limit=100), batches=[])
            landed = Landed(spark, "", pages=pages, batches=batches)
            got = ingest.artist_id_batches(ingest.playlist_artist_ids(landed.docs)).collect()
            assert sorted(r["n_ids"] for r in got) == sizes
            doc = ingest.artist_documents(landed.adocs).first()
            assert doc["artists"] == [] and doc["total_number_of_requests"] == 0
    finally:
        for k in extra:
            golden.ARTISTS.pop(k, None)
