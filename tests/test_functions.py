"""Column expressions: exact shares, surrogate keys, JSON renderings and request counts."""

import json

from pyspark.sql import functions as F

from setlist.functions import additional_artists_json, genres_json, request_count, share, surrogate_key


def test_share_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 16), (201, 400), (1001, 2000), (0, 5), (5, 5), (1, 0)], "a long, b long")
    got = [r[0] for r in df.select(share("a", "b")).collect()]
    assert [None if g is None else float(g) for g in got] == [0.063, 0.503, 0.501, 0.0, 1.0, None]


def test_surrogate_key(spark):
    df = spark.createDataFrame([("T1", "2025-09-01", None)], "a string, d string, n string")
    df = df.withColumn("d", F.col("d").cast("date"))
    r = df.select(surrogate_key("a", "d").alias("k"), surrogate_key("a", "n").alias("kn")).first()
    assert r["k"] == "1a15b8d04f62668a8a9f8bac705a0e05"
    import hashlib

    assert r["kn"] == hashlib.md5(b"T1-_dbt_utils_surrogate_key_null_").hexdigest()


def test_genres_json(spark):
    df = spark.createDataFrame([(["rock", "indie rock"],), ([],), (None,), (["a", None],)], "g array<string>")
    got = [json.loads(r[0]) for r in df.select(genres_json("g")).collect()]
    assert got == [{"1": "rock", "2": "indie rock"}, {}, {}, {"1": "a", "2": None}]


def test_additional_artists_json(spark):
    schema = "a array<struct<id:string,name:string>>"
    df = spark.createDataFrame([([("A", "x")],), ([("A", "x"), ("B", "Bêta"), ("C", None)],)], schema)
    got = [json.loads(r[0]) for r in df.select(additional_artists_json("a")).collect()]
    assert got[0] == {}
    assert got[1] == {
        "2": {"track_artist_id": "B", "track_artist_name": "Bêta"},
        "3": {"track_artist_id": "C", "track_artist_name": None},
    }


def test_request_count(spark):
    df = spark.createDataFrame([(5, 2), (0, 100), (None, 100), (100, None), (100, 100), (101, 100)], "t int, l int")
    assert [r[0] for r in df.select(request_count("t", "l")).collect()] == [3, 0, None, None, 1, 2]
