"""Writes that are stopped, replayed or run again without rows."""

import datetime as dt
import os

import pytest
from setlist.operators import merge
from setlist.schemas import SPECS
from setlist.sources.files import read_extract, write_extract
from setlist.sources.warehouse import Warehouse

FACT = SPECS["fact_track_popularity"]


def popularity(spark, values):
    return spark.sql(
        f"select t track_id, cast(d as date) date, p track_popularity, timestamp_ntz'2025-09-03 00:00:00' last_updated_at from values {values} v(t, d, p)"
    )


def test_a_stop_between_two_dates_loses_no_row(spark, scratch, monkeypatch):
    old = popularity(spark, "('a','2025-09-01',1), ('b','2025-09-01',2), ('a','2025-09-02',3), ('b','2025-09-02',4)")
    new = popularity(spark, "('a','2025-09-01',10), ('a','2025-09-02',30)").selectExpr("*", "date ds", "'p' playlist_id", "1 position")
    want = sorted(map(str, merge.upsert(old, new, FACT).collect()))
    wh = Warehouse(spark, scratch)
    wh.replace(FACT, old)

    def stop(self, spec, name):  # one date is gone and its new rows are not there yet
        old.where("false").drop("date").write.mode("overwrite").parquet(f"{self.path(spec.name)}/date=2025-09-01")
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "_copy_staged", stop)
        with pytest.raises(InterruptedError):
            wh.upsert(FACT, new)
    assert wh.read(FACT).count() == 2
    again = Warehouse(spark, scratch)
    again.upsert(FACT, new)
    assert sorted(map(str, again.read(FACT).collect())) == want


def test_a_day_run_again_without_rows_keeps_none(spark, scratch):
    days = ["2025-09-01", "2025-09-02"]
    rows = popularity(spark, "('a','2025-09-01',1), ('a','2025-09-02',2)").selectExpr("*", "date ds")
    write_extract(rows, scratch, FACT.name, days)
    write_extract(rows.where("false"), scratch, FACT.name, days[:1])
    assert [r.date for r in read_extract(spark, scratch, FACT).collect()] == ["2025-09-02"]
    (header,) = [f for f in os.listdir(f"{scratch}/{FACT.name}/ds=2025-09-01") if f.endswith(".csv")]
    with open(f"{scratch}/{FACT.name}/ds=2025-09-01/{header}") as f:
        assert f.read().strip() == ",".join(FACT.columns)


def test_only_current_rows_stay_after_removal(spark, scratch, monkeypatch):
    """Replaced versions and the rests of a stopped load go; what another run wrote is only named."""
    dim = SPECS["dim_artists"]
    row = spark.sql("select 'a' artist_id, 'x' artist_name, '{}' artist_genres, 1 artist_popularity, 2 artist_total_followers, '' artist_external_url, timestamp_ntz'2025-09-03 00:00:00' last_updated_at")
    fact = popularity(spark, "('a','2025-09-01',1), ('b','2025-09-02',2)")
    incoming = popularity(spark, "('a','2025-09-01',5)").selectExpr("*", "date ds", "'p' playlist_id", "1 position")
    Warehouse(spark, scratch).replace(dim, row)
    wh = Warehouse(spark, scratch)
    wh.replace(dim, row)
    wh.replace(dim, row.union(row.withColumn("artist_id", row.artist_popularity.cast("string"))))
    wh.replace(FACT, fact)
    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "_copy_staged", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            wh.upsert(FACT, incoming)
    assert wh.stored_files(dim).count() == 4 and wh.stored_files(FACT).count() == 4
    assert wh.remove_superseded() == wh.remove_superseded() == [f"{scratch}/dim_artists/v=000000"]
    assert wh.stored_files(dim).count() == 3 and wh.read(dim).count() == 2
    assert wh.stored_files(FACT).count() == wh.read(FACT).count() == 2
    assert {r.track_id: r.track_popularity for r in wh.read(FACT).collect()} == {"a": 5, "b": 2}
