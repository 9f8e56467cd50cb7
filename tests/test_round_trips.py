"""Writing and reading back: CSV extracts, JSON snapshots, binding rows to types."""

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F
from setlist.operators import merge
from setlist.plans.landing import Landed
from setlist.schemas import  SPECS
from setlist.sources.files import read_extract, write_extract

# Awkward but made-up titles that must survive a text round trip unchanged.
AWKWARD = ["None", "NA", "null", "007", "", " lead", "trail ", 'say "hi", ok', "two\nlines", "Ünïcødé 東京 Ωμέγα", None]


def test_csv_extract_round_trip(spark, scratch):
    spec = SPECS["dim_playlists"]
    rows = [
        (f"P{i}", t, t, "U1", i, None, "https://example.test", dt.datetime(2026, 10, 1, 7, 0, i), dt.date(2026, 10, 1))
        for i, t in enumerate(AWKWARD)
    ]
    from pyspark.sql import types as T

    schema = T.StructType([*spec.schema.fields, T.StructField("ds", T.DateType())])
    df = spark.createDataFrame(rows, schema)
    write_extract(df, scratch, spec.name)
    back = read_extract(spark, scratch, spec)
    accepted, rejected = merge.conform(back, spec)
    assert rejected.count() == 0
    got = {r["playlist_id"]: (r["playlist_name"], r["playlist_description"]) for r in accepted.collect()}
    assert got == {f"P{i}": (t, t) for i, t in enumerate(AWKWARD)}


def test_empty_extract_is_readable(spark, scratch):
    spec = SPECS["dim_artist_genres"]
    df = spark.createDataFrame([], spark.createDataFrame([], spec.schema).withColumn("ds", F.lit(None).cast("date")).schema)
    write_extract(df, scratch, spec.name)
    assert read_extract(spark, scratch, spec).count() == 0


def test_conform_rejects_unfit_values_and_null_keys(spark):
    spec = SPECS["fact_track_popularity"]
    # made-up extract lines: a fractional popularity, a null key, a bad date and a good row
    rows = [("T1", "2026-10-01", "1.5", "2026-10-01T07:00:00.000000"),
            (None, "2026-10-01", "3", "2026-10-01T07:00:00.000000"),
            ("T2", "not a date", "4", "2026-10-01T07:00:00.000000"),
            ("T3", "2026-10-01", "7", "2026-10-01T07:00:00.000000")]
    df = spark.createDataFrame(rows, "track_id string, date string, track_popularity string, last_updated_at string")
    ok, bad = merge.conform(df, spec)
    assert [r["track_id"] for r in ok.collect()] == ["T3"]
    assert sorted(r["reject_reason"] for r in bad.collect()) == ["null track_id", "unfit date", "unfit track_popularity"]
