"""What landed rows turn into when clocks, spacing or plans could get in the way."""

import datetime as dt

from conftest import data_dir
from setlist.functions.columns import utc_wall_clock
from setlist.operators import merge
from setlist.plans import landing
from setlist.schemas import SPECS


def _exchanges(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Aggregate" in line and "partial" in line]


def test_header_queries_do_not_shuffle_items(spark):
    moved = _exchanges(landing.flatten_dim_playlists(spark, data_dir("sf0.001")))
    assert moved and not any("items" in line for line in moved)


def test_wall_clock_keeps_the_repeated_hour_apart(spark):
    first = 1_762_061_400  # 2025-11-02 05:30 UTC, 01:30 in New York, as is the hour after
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.sql(f"select timestamp_seconds(s) t from values ({first}), ({first + 3600}) v(s)")
        got = [r[0] for r in df.select(utc_wall_clock(df, "t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [dt.datetime(2025, 11, 2, 5, 30), dt.datetime(2025, 11, 2, 6, 30)]


def test_change_audit_compares_json_by_value(spark):
    spec = SPECS["dim_artists"]
    blank = dict.fromkeys(spec.columns)
    day = dt.datetime(2026, 10, 1)

    def table(*rows, extra=False):
        schema = spec.schema
        data = [{**blank, "last_updated_at": day, **r} for r in rows]
        out = spark.createDataFrame([tuple(d[c] for c in spec.columns) for d in data], schema)
        return out.selectExpr("*", "date'2026-10-01' ds", "'p' playlist_id", "1 position") if extra else out

    old = table({"artist_id": "a", "artist_genres": '{"1": "pop", "2": "rock"}'}, {"artist_id": "b", "artist_genres": '{"1": "pop"}'})
    new = table({"artist_id": "a", "artist_genres": '{"1":"pop","2":"rock"}'}, {"artist_id": "b", "artist_genres": "{}"}, extra=True)
    got = {r.key_text: (r.change, r.changed_columns) for r in merge.change_audit(old, new, spec).collect()}
    assert got == {"a": ("unchanged", []), "b": ("update", ["artist_genres"])}


def test_items_and_artists_are_moved_once(spark):
    artists = _exchanges(landing.flatten_dim_artists(spark, data_dir("sf0.001")))
    assert len([line for line in artists if "artists" in line]) == 1
    plan = landing.flatten_dim_tracks(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate") < plan.index("Join")  # the plan names the last step first: items are joined as pages


def test_items_and_artists_are_not_sorted_before_they_move(spark):
    for query in (landing.flatten_dim_tracks, landing.flatten_dim_artists):
        plan = query(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
        moved = plan[plan.index("REPARTITION_BY_COL"):]  # the plan names the last step first
        assert "Sort" not in moved[: moved.index("Scan parquet")]


def test_the_pages_of_a_document_move_once(spark):
    documents = landing.stitch_playlist_pages(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    lists = documents[documents.index("collect_list"):]  # from the step that gathers a document down to its pages
    assert lists.count("Exchange") == 1


def test_repeat_requests_read_artist_ids_only(spark, monkeypatch):
    read = []
    monkeypatch.setattr(landing.ingest, "repeat_requests", lambda pages, docs, adocs: read.extend([docs.items, adocs.entries]))
    landing.plan_repeat_requests(spark, data_dir("sf0.001"))
    held = [df.schema[name].dataType.simpleString() for df, name in zip(read, ("item", "artist"))]
    assert held == ["struct<track:struct<album:struct<artists:array<struct<id:string>>>>>", "struct<id:string>"]
