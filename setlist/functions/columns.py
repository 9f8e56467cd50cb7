"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions`` so they run inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text written in place of a null value when building a surrogate key, so that
# keys with nulls in different places still hash apart.  It is the value used
# by the widely used surrogate-key macro this key format follows.
SURROGATE_KEY_NULL = "_dbt_utils_surrogate_key_null_"

# Labels given to a track genre that is missing and to a genre that the
# playlist's seed does not map.
BLANK_GENRE = "(blank)"
UNCATEGORIZED = "(uncategorized)"


def surrogate_key(*cols: str | Column) -> Column:
    """Lower-case MD5 hex of the values as text joined by ``-``, nulls written as a sentinel.

    ``concat_ws`` skips nulls, so each value is coalesced first; dates render as
    ``YYYY-MM-DD`` through the string cast.
    """
    parts = [
        F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"), F.lit(SURROGATE_KEY_NULL))
        for c in cols
    ]
    return F.md5(F.concat_ws("-", *parts))


def default_label(col: str | Column, label: str) -> Column:
    """Replace null with a fixed label such as ``(blank)``."""
    return F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit(label))


def share(part: str | Column, whole: str | Column, places: int = 3) -> Column:
    """Exact ``part / whole`` rounded half away from zero, as ``decimal(places+1, places)``.

    Integer arithmetic avoids the double rounding a decimal division would do
    at its own result scale: for non-negative counts,
    ``floor((2 * 10^places * part + whole) / (2 * whole)) / 10^places``.
    A zero or null denominator gives null.
    """
    p = F.col(part) if isinstance(part, str) else part
    w = F.col(whole) if isinstance(whole, str) else whole
    scale = 10**places
    out_type = f"decimal({places + 1},{places})"
    units = (F.lit(2 * scale) * p.cast("long") + w.cast("long")).cast("decimal(38,0)")
    units = F.floor(units / (F.lit(2) * w.cast("decimal(38,0)")))
    value = (units.cast("decimal(38,0)") / F.lit(scale)).cast(out_type)
    return F.when(w.isNull() | (w == 0) | p.isNull(), F.lit(None).cast(out_type)).otherwise(value)


def sorted_set(col: str | Column) -> Column:
    """Distinct non-null values in ascending code-point order."""
    return F.array_sort(F.collect_set(col))


def request_count(total: str | Column, size: str | Column) -> Column:
    """``ceil(total / size)`` as int: 0 when total is 0, null when either is null or size is 0."""
    t = F.col(total) if isinstance(total, str) else total
    s = F.col(size) if isinstance(size, str) else size
    return (
        F.when(t.isNull() | s.isNull(), F.lit(None))
        .when(t == 0, F.lit(0))
        .when(s == 0, F.lit(None))
        .otherwise(F.ceil(t.cast("double") / s.cast("double")))
        .cast("int")
    )


def genres_json(genres: str | Column) -> Column:
    """An artist's genre list as a numbered JSON object, ``{}`` when there is none."""
    g = F.col(genres) if isinstance(genres, str) else genres
    entries = F.transform(g, lambda x, i: F.struct((i + 1).cast("string").alias("k"), x.alias("v")))
    return F.when(g.isNull() | (F.size(g) == 0), F.lit("{}")).otherwise(
        F.to_json(F.map_from_entries(entries), {"ignoreNullFields": "false"})
    )


def additional_artists_json(artists: str | Column) -> Column:
    """Album artists after the first, keyed by list position from ``"2"``.

    Each value is ``{"track_artist_id": id, "track_artist_name": name}``; a
    single artist gives ``{}``.
    """
    a = F.col(artists) if isinstance(artists, str) else artists
    later = F.filter(
        F.transform(
            a,
            lambda x, i: F.struct(
                (i + 1).cast("string").alias("k"),
                F.struct(
                    x["id"].alias("track_artist_id"), x["name"].alias("track_artist_name")
                ).alias("v"),
                i.alias("i"),
            ),
        ),
        lambda e: e["i"] > 0,
    )
    pairs = F.transform(later, lambda e: F.struct(e["k"].alias("k"), e["v"].alias("v")))
    return F.when(a.isNull() | (F.size(a) <= 1), F.lit("{}")).otherwise(
        F.to_json(F.map_from_entries(pairs), {"ignoreNullFields": "false"})
    )


def utc_wall_clock(df: DataFrame, col: str | Column) -> Column:
    """A ``timestamp`` as its UTC wall-clock ``timestamp_ntz``, whatever the session zone.

    It is counted from the epoch, so that the hour a zone repeats in autumn stays two hours.
    """
    c = F.col(col) if isinstance(col, str) else col
    seconds = (F.unix_micros(c).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def parse_utc_instant(col: str | Column) -> Column:
    """ISO-8601 text such as ``2025-08-01T10:00:00Z`` as a ``timestamp``; null when null or unparsable."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX")),
    )


def primary_artist(artists: str | Column) -> Column:
    """The first entry of an album artist list, or null for a null or empty list (no index error)."""
    a = F.col(artists) if isinstance(artists, str) else artists
    return F.get(a, 0)


def with_run_stamps(df: DataFrame, ds: str, ts: str) -> DataFrame:
    """Add the run's ``date`` and ``last_updated_at`` (``ts`` as UTC wall-clock time).

    ``ts`` is ISO-8601 text with an offset; it is converted to UTC before the
    zone is dropped, so a run stamped in any zone records the same instant.
    """
    instant = F.to_timestamp(F.lit(ts))
    return df.withColumn("date", F.lit(ds).cast("date")).withColumn("last_updated_at", utc_wall_clock(df, instant))
