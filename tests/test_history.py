"""Versions, memberships, spellings and repeat requests, against results worked out by hand."""

import datetime as dt

from conftest import data_dir
from golden import DAY, ITEMS, TS, batch_rows, frames, pages_rows
from setlist.operators import history, ingest
from setlist.plans import insights, records
from setlist.plans.landing import Landed
from setlist.schemas import SPECS

NEXT = dt.date(2025, 9, 2)


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_memberships_span_the_days_that_list_a_track(spark):
    later = pages_rows(day=NEXT, items=ITEMS[:2])
    pages, batches, _ = frames(spark, pages=pages_rows() + later)
    got = {r.track_id: r for r in history.track_memberships(Landed(spark, "", pages=pages, batches=batches).docs).collect()}
    assert {t: (r.first_ds, r.last_ds, r.days_listed, r.still_listed) for t, r in got.items()} == {
        "T1": (DAY, NEXT, 2, True),
        "T2": (DAY, NEXT, 2, True),
        "T3": (DAY, DAY, 1, False),
        "T4": (DAY, DAY, 1, False),
    }
    added = spark.sql("select timestamp'2025-08-01 10:00:00Z'").first()[0]
    assert got["T1"].added_at == added  # the earlier of its two places


def test_repeat_requests_name_missing_pages_and_artists(spark):
    pages = [p for p in pages_rows() if p[6][2] != 2]  # the page at offset 2 never landed
    pages.append(("P2", None, None, None, None, None, None, DAY, TS))  # made up: only an error body landed
    pages, batches, _ = frames(spark, pages=pages, batches=batch_rows(ids=("AR2",)))
    landed = Landed(spark, "", pages=pages, batches=batches)
    assert rows(ingest.repeat_requests(landed.pages, landed.docs, landed.adocs)) == {
        ("page", "P1", DAY, 1, 2, None),
        ("page", "P2", DAY, 0, 0, None),
        ("artists", "P1", DAY, 0, None, "AR1"),
    }


def test_spellings_prefer_what_most_artists_carry(spark):
    genres = spark.sql("select * from values ('a','Indie  Pop'), ('b','indie pop'), ('c','indie pop'), ('a','rock') t(artist_id, artist_genre)")
    seed = spark.sql("select * from values ('p','indie pop '), ('q','Rock\\t'), ('q',null) t(playlist_id, track_genre)")
    assert rows(history.genre_spellings(genres, seed)) == {
        ("Indie  Pop", "indie pop", 1, 0),
        ("indie pop", "indie pop", 2, 0),
        ("indie pop ", "indie pop", 0, 1),
        ("rock", "rock", 1, 0),
        ("Rock\t", "rock", 0, 1),
    }


def test_category_popularity_counts_a_track_once_per_category(spark):
    categorized = spark.sql("select * from values ('t','rock'), ('t','rock'), ('t','pop'), ('u','rock'), ('v','pop') t(track_id, genre_category)")
    facts = spark.sql(
        "select track_id, date'2025-09-01' date, p track_popularity from values ('t',10), ('u',30), ('v',null), ('gone',9) t(track_id, p)"
    )
    assert rows(history.category_popularity(categorized, facts)) == {(DAY, "rock", 2, 20.0), (DAY, "pop", 1, 10.0)}


def test_versions_start_only_where_values_change(spark):
    tracked = ["artist_name", "artist_genres"]
    stored = spark.sql("""select 'a' artist_id, 'A' artist_name, '{"1": "pop"}' artist_genres""")
    daily = spark.sql("""select artist_id, artist_name, artist_genres, cast(ds as date) ds from values
        ('a', 'A', '{"1":"pop"}', '2025-09-01'), ('a', null, '{}', '2025-09-02'), ('a', null, '{}', '2025-09-03'),
        ('b', 'B', '{}', '2025-09-02') t(artist_id, artist_name, artist_genres, ds)""")
    got = history.dimension_versions(stored, daily, SPECS["dim_artists"], tracked).drop("table_name", *tracked)
    assert sorted((r.key_text, r.version, r.valid_from, r.valid_to, r.changed_columns) for r in got.collect()) == [
        ("a", 1, None, NEXT, []),
        ("a", 2, NEXT, None, ["artist_genres", "artist_name"]),
        ("b", 1, NEXT, None, []),
    ]


def test_erasing_an_owner_leaves_no_trace_and_nothing_to_repeat(spark, scratch):
    root = data_dir("sf0.001")
    owner = spark.read.parquet(f"{root}/dim_playlists.parquet").agg({"playlist_owner_id": "min"}).first()[0]
    report = {r.table_name: r for r in records.erase_playlist_owner(spark, root, owner, scratch).collect()}
    for name, r in report.items():
        assert r.removed + r.remaining == spark.read.parquet(f"{root}/{name}.parquet").count()
    assert report["dim_playlists"].removed > 0 and report["dim_tracks"].removed == 0
    assert spark.read.parquet(f"{scratch}/playlist_pages.parquet").where(f"owner.id = '{owner}'").isEmpty()
    again = records.erase_playlist_owner(spark, scratch, owner, f"{scratch}/again").collect()
    assert all(r.removed == 0 and r.changed == 0 for r in again)


def test_genre_clusters_fit_better_than_one_cluster(spark):
    genres = {}
    for r in spark.read.parquet(f"{data_dir('sf0.01')}/dim_artist_genres.parquet").collect():
        genres.setdefault(r.artist_id, set()).add(r.artist_genre)
    got = insights.artist_genre_clusters(spark, data_dir("sf0.01")).collect()
    assert {r.artist_id for r in got} == set(genres) and {r.cluster_id for r in got} <= set(range(20))
    held = [g for s in genres.values() for g in s]
    common = sorted(set(held), key=lambda g: (-held.count(g), g))[:3]

    def fit(top):
        return sum(len(genres[a] & set(t)) / len(genres[a]) for a, t in top) / len(genres)

    assert fit((r.artist_id, r.top_genres) for r in got) >= 1.5 * fit((a, common) for a in genres)
