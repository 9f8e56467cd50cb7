"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math

import duckdb

# Columns holding build times, which differ between any two runs.
OPEN_COLUMNS = {"table_created_at"}
# Columns holding JSON text, compared as parsed values.
JSON_COLUMNS = {"track_additional_artists", "artist_genres"}

TABLES = (
    "playlist_pages artist_batches genre_categories dim_playlists dim_tracks dim_track_artists dim_artists "
    "dim_artist_genres fact_playlist_popularity_and_size fact_track_popularity fact_artist_popularity"
).split()


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v, col: str):
    if v is None:
        return None
    if col in JSON_COLUMNS and isinstance(v, str):
        return _norm(json.loads(v), "")
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (dt.date,)):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, "")) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x, "")) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, "") for x in v)
    return v


def spark_rows(df, columns):
    return [tuple(_norm(r[c], c) for c in columns) for r in df.collect()]


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    out = []
    for r in rel.fetchall():
        d = dict(zip(names, r))
        out.append(tuple(_norm(d[c], c) for c in columns))
    return out


def compare(df, con, sql) -> tuple[bool, str]:
    cols = [c for c in df.columns if c not in OPEN_COLUMNS]
    dcols = con.sql(sql).columns
    if [c for c in dcols if c not in OPEN_COLUMNS] != cols:
        return False, f"columns differ: spark={cols} duckdb={dcols}"
    a = sorted(spark_rows(df, cols), key=repr)
    b = sorted(duck_rows(con, sql, cols), key=repr)
    if a == b:
        return True, f"{len(a)} rows"
    sa, sb = set(a), set(b)
    only_a = [x for x in a if x not in sb][:3]
    only_b = [x for x in b if x not in sa][:3]
    return False, f"spark {len(a)} rows, duckdb {len(b)} rows; only spark: {only_a}; only duckdb: {only_b}"
