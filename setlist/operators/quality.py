"""Data-quality checks and integrity reports over the warehouse and its models.

Checks return rows ``(table_name, column_name, check_name, failures, passed)``
so that a whole run's report is one DataFrame.  ``unique`` and ``not_null`` on
the same column share one aggregation: a grouped count by the column gives
both the repeated values and the null rows, and the group-by combines
map-side, so a value held by a third of the rows does not overload a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _row(table: str, column: str | None, check: str, failures) -> DataFrame:
    return failures.select(
        F.lit(table).alias("table_name"),
        F.lit(column).cast("string").alias("column_name"),
        F.lit(check).alias("check_name"),
        F.col("failures").cast("long").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )


def check_not_empty(df: DataFrame, table: str) -> DataFrame:
    """0 failures when the table has a row, else 1.  Reads at most one row."""
    f = df.limit(1).agg(F.when(F.count("*") > 0, 0).otherwise(1).alias("failures"))
    return _row(table, None, "not_empty", f)


def check_unique_and_not_null(df: DataFrame, table: str, column: str) -> DataFrame:
    """``unique`` (distinct non-null values occurring more than once) and ``not_null`` (null rows)."""
    # surrogate keys are hex digits, which move as half as many bytes
    text = F.col(column).cast("string")
    digits = F.coalesce(text.rlike(r"\A[0-9a-f]{32}\z"), F.lit(False))
    packed, other = F.when(digits, F.unhex(text)), F.when(~digits, F.col(column))
    per_value = df.groupBy(packed.alias("_packed"), other.alias("_other")).agg(F.count("*").alias("_n")).select(
        (F.col("_packed").isNotNull() | F.col("_other").isNotNull()).alias("_given"), "_n"
    )
    f = per_value.agg(
        F.coalesce(F.sum(F.when(F.col("_given") & (F.col("_n") > 1), 1)), F.lit(0)).alias("u"),
        F.coalesce(F.sum(F.when(~F.col("_given"), F.col("_n"))), F.lit(0)).alias("nn"),
    )
    return _row(table, column, "unique", f.select(F.col("u").alias("failures"))).unionByName(
        _row(table, column, "not_null", f.select(F.col("nn").alias("failures")))
    )


def check_unique(df: DataFrame, table: str, column: str) -> DataFrame:
    """Distinct non-null values occurring in more than one row."""
    f = (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("_n"))
        .agg(F.count_if(F.col("_n") > 1).alias("failures"))
    )
    return _row(table, column, "unique", f)


def check_not_null_all(df: DataFrame, table: str) -> DataFrame:
    """``not_null`` for every column of a table in one pass."""
    f = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    stacked = f.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failures")) for c in df.columns])
        ).alias("s")
    ).select("s.*")
    return stacked.select(
        F.lit(table).alias("table_name"),
        "column_name",
        F.lit("not_null").alias("check_name"),
        F.col("failures").cast("long").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )


# The checks run after a model build: (model, column) pairs checked for
# uniqueness and non-nullness, in the order they are reported.
MODEL_KEY_CHECKS = (
    ("stage_dim_artist_genres", "table_id"),
    ("stage_dim_track_artists", "table_id"),
    ("stage_fact_track_popularity", "table_id"),
    ("stage_fact_artist_popularity", "table_id"),
    ("stage_fact_playlist_size", "table_id"),
    ("stage_dim_playlists", "playlist_id"),
    ("stage_dim_tracks", "track_id"),
    ("stage_dim_artists", "artist_id"),
    ("track_genres", "table_id"),
    ("categorized_track_genres", "table_id"),
    ("playlist_genre_counts", "table_id"),
    ("playlist_category_rollup", "table_id"),
    ("track_genre_sets", "track_id"),
    ("artist_genre_sets", "artist_id"),
    ("playlist_genre_summary", "table_id"),
    ("track_summary", "track_id"),
    ("artist_summary", "artist_id"),
)


def quality_report(sources: dict[str, DataFrame], models: dict[str, DataFrame]) -> DataFrame:
    """The 42 checks: not_empty on each source table, unique and not_null on each model key."""
    parts = [check_not_empty(df, name) for name, df in sources.items()]
    parts += [check_unique_and_not_null(models[m], m, c) for m, c in MODEL_KEY_CHECKS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reference_integrity(
    tracks: DataFrame, bridge: DataFrame, artists: DataFrame, artist_genres: DataFrame, playlists: DataFrame
) -> DataFrame:
    """Distinct keys that point nowhere, per kind of reference.  Nulls are not orphans."""

    def orphans(name: str, left: DataFrame, col: str, right: DataFrame, rcol: str) -> DataFrame:
        keys = left.select(F.col(col).alias("_k")).where(F.col("_k").isNotNull()).distinct()
        missing = keys.join(right.select(F.col(rcol).alias("_k")), "_k", "left_anti")
        return missing.agg(F.count("*").cast("long").alias("orphans")).select(
            F.lit(name).alias("check_name"), "orphans"
        )

    first_artist = bridge.where(F.col("track_artist_order") == 1).select("track_id", "track_artist_id")
    mismatch = (
        tracks.where(F.col("track_artist_id").isNotNull())
        .select("track_id", "track_artist_id")
        .join(first_artist, ["track_id", "track_artist_id"], "left_anti")
        .select("track_id")
        .distinct()
        .agg(F.count("*").cast("long").alias("orphans"))
        .select(F.lit("primary_artist_mismatch").alias("check_name"), "orphans")
    )
    return (
        orphans("tracks_without_bridge", tracks, "track_id", bridge, "track_id")
        .unionByName(orphans("bridge_without_track", bridge, "track_id", tracks, "track_id"))
        .unionByName(orphans("bridge_artist_unknown", bridge, "track_artist_id", artists, "artist_id"))
        .unionByName(orphans("genre_artist_unknown", artist_genres, "artist_id", artists, "artist_id"))
        .unionByName(orphans("track_playlist_unknown", tracks, "playlist_id", playlists, "playlist_id"))
        .unionByName(mismatch)
    )


def missing_days(fact: DataFrame, table: str) -> DataFrame:
    """Days between a fact table's first and last date on which it has no row.

    The calendar is generated from the (one-row) date range and anti-joined to
    the distinct loaded dates; both sides hold one row per day.
    """
    loaded = fact.select("date").distinct()
    span = fact.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    calendar = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date")
    )
    return calendar.join(loaded, "date", "left_anti").select(F.lit(table).alias("table_name"), "date")
