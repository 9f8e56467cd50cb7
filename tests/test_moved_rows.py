"""Merges and documents move each row as seldom as they can."""

from pyspark.sql import functions as F

from setlist.operators import ingest, merge
from setlist.operators.quality import check_unique_and_not_null
from setlist.schemas import DIM_ARTISTS, FACT_TRACK_POPULARITY, PLAYLIST_PAGE


def test_merge_moves_rows_once(spark):
    stored = spark.createDataFrame([("a", "Old"), ("b", "Kept")], "artist_id string, artist_name string")
    rest = {f.name: F.lit(None).cast(f.dataType) for f in DIM_ARTISTS.schema if f.name not in stored.columns}
    target = stored.withColumns(rest)
    new = spark.createDataFrame([("a", "New", 2), ("a", "Older", 1), ("c", "Added", 1)], "artist_id string, artist_name string, position int")
    merged = merge.upsert(target, new.withColumns(rest), DIM_ARTISTS, ("position",))
    assert {(r.artist_id, r.artist_name) for r in merged.collect()} == {("a", "New"), ("b", "Kept"), ("c", "Added")}
    plan = merged._jdf.queryExecution().sparkPlan().toString() + merged._jdf.queryExecution().executedPlan().initialPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_days_of_a_page_lie_together(spark):
    page = "named_struct('total', 1, 'limit', 100, 'offset', 0, 'next', '', 'items', array(named_struct('added_at', '', 'track', named_struct('id', 't'))))"
    made = spark.range(40).selectExpr("concat('p', id % 8) id", "'n' name", f"{page} tracks", "date_add(date'2026-01-01', int(id div 8)) ds", "timestamp'2026-01-09' ts")
    pages = spark.read.schema(PLAYLIST_PAGE).json(made.select(F.to_json(F.struct("*"))).rdd.map(lambda r: r[0]))
    with_partitions = ingest.playlist_documents(pages).items.select("id", "ds", F.spark_partition_id().alias("part"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = with_partitions.collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(rows) == 40 and len({(r.id, r.part) for r in rows}) == 8


def test_unique_check_tells_packed_keys_apart(spark):
    digest, upper = "0a" * 16, "0A" * 16
    df = spark.createDataFrame([(digest,), (digest,), (upper,), (digest + "\n",), ("x",), ("x",), (None,)], "k string")
    assert {r.check_name: r.failures for r in check_unique_and_not_null(df, "t", "k").collect()} == {"unique": 2, "not_null": 1}


def test_items_are_sorted_in_pieces_that_fit_in_memory(spark):
    pages = spark.range(40).selectExpr("concat('p', id) id", "1 ts", "array('x') items")
    counted = ingest.latest_landing(pages, ["id"], together=["id"], pieces=30)
    assert counted.count() == 40 and counted.rdd.getNumPartitions() == 30


def test_new_days_of_a_fact_are_not_compared_with_its_history(spark):
    rows = "select t track_id, cast(d as date) date, 1 track_popularity, timestamp_ntz'2026-01-03 00:00:00' last_updated_at from values {} v(t, d)"
    stored, new = spark.sql(rows.format("('a', '2026-01-01'), ('b', '2026-01-02')")), spark.sql(rows.format("('a', '2026-01-03')"))
    merged = merge.touched_partitions(stored, new, FACT_TRACK_POPULARITY)
    assert [str(r.date) for r in merged.collect()] == ["2026-01-03"]
    assert "Exchange" not in merged._jdf.queryExecution().executedPlan().toString()
    again = merge.touched_partitions(stored, new.union(spark.sql(rows.format("('a', '2026-01-02')"))), FACT_TRACK_POPULARITY)
    assert sorted((r.track_id, r.date.day) for r in again.collect()) == [("a", 2), ("a", 3), ("b", 2)]
