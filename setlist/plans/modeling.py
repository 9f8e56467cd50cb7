"""Queries over the stored warehouse tables: staging and genre models, checks and reports.

Every public function takes ``(spark, root)``, where ``root`` holds the eight
warehouse tables and the genre seed as Parquet.  Models are built in full, stored
under ``out_root`` (by default a new folder in the cluster's checkpoint folder)
and returned as stored; ranked and trimmed views are published under their name
for the session, without a copy.  The checks and reports are lazy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setlist.operators import marts, quality
from setlist.plans.models import (
    TABLE_MODELS,
    VIEW_MODELS,
    build_models,
    genre_seed,
    materialize_models,
    warehouse_tables,
)
from setlist.sources.files import materialize_table, new_run_dir, publish_view, table_path


def _models(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return build_models(warehouse_tables(spark, root), genre_seed(spark, root))


def _store(spark: SparkSession, root: str, model: str, out_root: str | None) -> DataFrame:
    return materialize_table(_models(spark, root)[model], table_path(out_root or new_run_dir(spark, "models"), model))


def _publish(spark: SparkSession, root: str, view: str) -> DataFrame:
    return publish_view(_models(spark, root)[view], view)


def stage_dim_playlists(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """dim_playlists with its declared columns."""
    return _store(spark, root, "stage_dim_playlists", out_root)


def stage_dim_tracks(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """dim_tracks with its declared columns."""
    return _store(spark, root, "stage_dim_tracks", out_root)


def stage_dim_artists(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """dim_artists with its declared columns."""
    return _store(spark, root, "stage_dim_artists", out_root)


def stage_dim_artist_genres(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """dim_artist_genres behind a surrogate key of (artist_id, artist_genre)."""
    return _store(spark, root, "stage_dim_artist_genres", out_root)


def stage_dim_track_artists(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """dim_track_artists behind a surrogate key of (track_id, track_artist_id)."""
    return _store(spark, root, "stage_dim_track_artists", out_root)


def stage_fact_track_popularity(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """fact_track_popularity behind a surrogate key of (track_id, date)."""
    return _store(spark, root, "stage_fact_track_popularity", out_root)


def stage_fact_artist_popularity(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """fact_artist_popularity behind a surrogate key of (artist_id, date)."""
    return _store(spark, root, "stage_fact_artist_popularity", out_root)


def stage_fact_playlist_size(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """fact_playlist_popularity_and_size behind a surrogate key of (playlist_id, date)."""
    return _store(spark, root, "stage_fact_playlist_size", out_root)


def track_genres(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Every track with each genre of each album artist, '(blank)' where none."""
    return _store(spark, root, "track_genres", out_root)


def categorized_track_genres(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Track genres with the category their playlist's seed assigns."""
    return _store(spark, root, "categorized_track_genres", out_root)


def playlist_genre_counts(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Genre rows per playlist and genre with category and grand totals."""
    return _store(spark, root, "playlist_genre_counts", out_root)


def playlist_category_rollup(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Genre counts rolled up to categories per playlist name."""
    return _store(spark, root, "playlist_category_rollup", out_root)


def playlist_genre_summary(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Each playlist name's categories with count, share and sub-genres."""
    return _store(spark, root, "playlist_genre_summary", out_root)


def playlist_genre_view(spark: SparkSession, root: str) -> DataFrame:
    """The playlist genre summary without key and build time."""
    return _publish(spark, root, "playlist_genre_view")


def playlist_genre_summary_by_playlist(spark: SparkSession, root: str) -> DataFrame:
    """Genre category mix within each playlist, shares of that playlist's own genre rows."""
    return marts.genre_mix_by_playlist(_models(spark, root)["categorized_track_genres"])


def track_genre_sets(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Per track: sorted distinct categories and sub-genres."""
    return _store(spark, root, "track_genre_sets", out_root)


def artist_genre_sets(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Per playlist and album artist: sorted distinct categories and sub-genres."""
    return _store(spark, root, "artist_genre_sets", out_root)


def track_summary(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Each track with names, genres and latest popularity."""
    return _store(spark, root, "track_summary", out_root)


def artist_summary(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Each playlist's album artists with name, genres and latest popularity."""
    return _store(spark, root, "artist_summary", out_root)


def tracks_by_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Track summaries without ids, ranked most popular first."""
    return _publish(spark, root, "tracks_by_popularity")


def artists_by_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Artist summaries without ids, ranked most popular first."""
    return _publish(spark, root, "artists_by_popularity")


def build_genre_models(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Load the seed, rebuild the 17 model tables in full, publish the 3 views; report row counts.

    Tables are written under ``out_root`` (by default a fresh folder in the
    cluster's checkpoint folder).  Counts are read back from the stored tables.
    """
    out = out_root or new_run_dir(spark, "models")
    stored = materialize_models(spark, warehouse_tables(spark, root), genre_seed(spark, root), out)
    return model_row_counts(stored)


def model_row_counts(models: dict[str, DataFrame]) -> DataFrame:
    """One row per model with its row count, as one union of global counts."""
    parts = [
        models[name].agg(F.count("*").cast("long").alias("rows")).select(F.lit(name).alias("model_name"), "rows")
        for name in (*TABLE_MODELS, *VIEW_MODELS)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_report(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The 42 checks over the warehouse tables and the models built on them; models and report are stored."""
    out = out_root or new_run_dir(spark, "checked")
    wh = warehouse_tables(spark, root)
    models = materialize_models(spark, wh, genre_seed(spark, root), out)
    return materialize_table(quality.quality_report(wh, models), table_path(out, "quality_report"))


def check_not_empty(spark: SparkSession, root: str) -> DataFrame:
    """not_empty for each of the eight warehouse tables."""
    parts = [quality.check_not_empty(df, name) for name, df in warehouse_tables(spark, root).items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "failures", "passed")


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """unique on the first column of each warehouse table."""
    parts = [quality.check_unique(df, name, df.columns[0]) for name, df in warehouse_tables(spark, root).items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", "failures", "passed")


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """not_null on every column of each warehouse table."""
    parts = [quality.check_not_null_all(df, name) for name, df in warehouse_tables(spark, root).items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", "failures", "passed")


def reference_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """References among the warehouse tables that point nowhere."""
    wh = warehouse_tables(spark, root)
    return quality.reference_integrity(
        wh["dim_tracks"], wh["dim_track_artists"], wh["dim_artists"], wh["dim_artist_genres"], wh["dim_playlists"]
    )


def missing_load_days(spark: SparkSession, root: str) -> DataFrame:
    """Days inside each fact table's history with no row."""
    wh = warehouse_tables(spark, root)
    names = ("fact_playlist_popularity_and_size", "fact_track_popularity", "fact_artist_popularity")
    out = quality.missing_days(wh[names[0]], names[0])
    for n in names[1:]:
        out = out.unionByName(quality.missing_days(wh[n], n))
    return out
