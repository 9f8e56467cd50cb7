"""Properties: stitching undoes paging, and results do not depend on partitioning or input order."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from compare import spark_rows
from golden import frames, item
from setlist.operators import ingest, merge
from setlist.plans.landing import Landed
from setlist.schemas import PLAYLIST_PAGE, SPECS

DAY = dt.date(2025, 9, 1)
TS = dt.datetime(2025, 9, 1, 7, 0, tzinfo=dt.timezone.utc)
ARTISTS = ["AR1", "AR2", "AR3"]


def _items(n):
    # made-up tracks: ids T0.., each by one or two of three artists
    return [(f"T{i}", f"Song {i}", ARTISTS[: 1 + i % 2], i % 101, "2025-08-01T10:00:00Z") for i in range(n)]


def _paged(items, limit, repeats, order_seed):
    import random

    total = len(items)
    rows = []
    for page, off in enumerate(range(0, max(total, 1), limit)):
        chunk = [item(*x) for x in items[off: off + limit]]
        head = ("Mix", "d", ("U1",), (1,), ("https://example.test/p",)) if page == 0 else (None,) * 5
        row = ("P1", *head, (total, limit, off, None, chunk), DAY, TS)
        rows.append(row)
        # the same page landed again later, with an older copy that must lose
        for r in range(repeats):
            rows.append(("P1", *head, (total, limit, off, None, chunk), DAY, TS + dt.timedelta(hours=r + 1)))
    random.Random(order_seed).shuffle(rows)
    return rows


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(n=st.integers(0, 23), limit=st.integers(1, 6), repeats=st.integers(0, 2), seed=st.integers(0, 99))
def test_stitching_undoes_paging(spark, n, limit, repeats, seed):
    items = _items(n)
    pages = spark.createDataFrame(_paged(items, limit, repeats, seed), PLAYLIST_PAGE).repartition(3)
    landed = Landed(spark, "", pages=pages, batches=frames(spark)[1].limit(0))
    doc = ingest.stitched_documents(landed.docs).collect()
    assert len(doc) == 1
    assert [i["track"]["id"] for i in doc[0]["items"]] == [x[0] for x in items]
    assert doc[0]["n_items"] == n
    positions = sorted((r["position"], r["item"]["track"]["id"]) for r in landed.docs.items.collect())
    assert positions == [(i, x[0]) for i, x in enumerate(items)]


def test_upserts_do_not_depend_on_partitioning_or_order(spark):
    pages, batches, _ = frames(spark)
    base = Landed(spark, "", pages=pages, batches=batches)
    shuffled = Landed(
        spark, "", pages=pages.repartition(5).orderBy("ts", ascending=False), batches=batches.repartition(4)
    )
    for name, spec in SPECS.items():
        empty = spark.createDataFrame([], spec.schema)
        a = spark_rows(merge.upsert(empty, base.flat[name], spec), spec.columns)
        b = spark_rows(merge.upsert(empty, shuffled.flat[name], spec), spec.columns)
        assert sorted(a, key=repr) == sorted(b, key=repr), name


def test_genre_counts_add_up_to_genre_rows(spark):
    from pyspark.sql import functions as F

    from conftest import data_dir
    from setlist.operators import marts
    from setlist.plans.models import build_models, genre_seed, warehouse_tables

    root = data_dir("odd")
    m = build_models(warehouse_tables(spark, root), genre_seed(spark, root))
    rows = m["categorized_track_genres"].count()
    counts = m["playlist_genre_counts"].agg(F.sum("genre_count"), F.max("total_genres_count")).first()
    assert counts[0] == rows == counts[1]
    mix = marts.genre_mix_by_playlist(m["categorized_track_genres"])
    per = mix.groupBy("playlist_id").agg(F.sum("genre_category_count").alias("s"), F.max("total_genres_count").alias("t"))
    assert per.where(F.col("s") != F.col("t")).count() == 0
    assert per.agg(F.sum("t")).first()[0] == rows
