"""A hand-built landed day: one playlist of five items over three pages and its artists.

Names, ids and texts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from setlist.schemas import ARTIST_BATCH, GENRE_SEED, PLAYLIST_PAGE, WAREHOUSE_TABLES

DAY = dt.date(2025, 9, 1)
TS = dt.datetime(2025, 9, 1, 7, 0, tzinfo=dt.timezone.utc)

ARTISTS = {
    "AR1": ("Alpha", ["rock", "indie rock"], 60),
    "AR2": ("Bêta", ["hard rock", "rock", "zydeco"], 40),
    "AR3": ("Gamma", [], 5),
}

# position, track id, name, album artists, popularity, added_at
ITEMS = [
    ("T1", "One", ["AR1"], 50, "2025-08-01T10:00:00Z"),
    ("T2", 'Two, "live"', ["AR1", "AR2"], 70, "2025-08-02T10:00:00Z"),
    ("T3", "None", ["AR3"], 10, "2025-08-03T10:00:00Z"),
    ("T4", "Four", ["AR2"], None, "2025-08-04T10:00:00Z"),
    ("T1", "One", ["AR1"], 50, "2025-08-05T10:00:00Z"),
]


def item(tid, name, artists, pop, added):
    album_artists = [(a, ARTISTS[a][0]) for a in artists]
    return (added, (tid, name, pop, (f"https://example.test/track/{tid}",), (f"L{tid}", f"Album {tid}", album_artists)))


def pages_rows(day=DAY, ts=TS, items=ITEMS, limit=2, playlist="P1", name="Road Mix"):
    total = len(items)
    rows = []
    for page, off in enumerate(range(0, max(total, 1), limit)):
        chunk = [item(*x) for x in items[off : off + limit]]
        nxt = None if off + limit >= total else f"https://example.test/next?offset={off + limit}"
        head = (name, "A drive", ("U1",), (12,), ("https://example.test/P1",)) if page == 0 else (None, None, None, None, None)
        rows.append((playlist, *head, (total, limit, off, nxt, chunk), day, ts))
    return rows


def batch_rows(day=DAY, ts=TS, ids=("AR1", "AR2", "AR3"), size=50, playlist="P1", artists=ARTISTS):
    rows = []
    for b, start in enumerate(range(0, len(ids), size)):
        chunk = []
        for a in ids[start : start + size]:
            n, genres, pop = artists[a]
            chunk.append((a, n, genres, pop, (pop * 100,), (f"https://example.test/artist/{a}",)))
        rows.append((playlist, day, b, ts, chunk))
    return rows


SEED = [
    ("P1", "(blank)", "(blank)"),
    ("P1", "rock", "rock"),
    ("P1", "hard rock", "rock"),
    ("P1", "indie rock", "indie"),
]


def frames(spark, pages=None, batches=None, seed=None):
    p = spark.createDataFrame(pages if pages is not None else pages_rows(), PLAYLIST_PAGE)
    b = spark.createDataFrame(batches if batches is not None else batch_rows(), ARTIST_BATCH)
    s = spark.createDataFrame(seed if seed is not None else SEED, GENRE_SEED)
    return p, b, s


def empty_warehouse(spark):
    return {spec.name: spark.createDataFrame([], spec.schema) for spec in WAREHOUSE_TABLES}
