"""Queries over landed API responses: documents, flattened rows and warehouse upserts.

Every public function takes ``(spark, root)``, where ``root`` is the folder
holding the Parquet tables, and returns a lazy DataFrame; upserts and the seed
are stored first and returned as stored.
"""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setlist.operators import ingest, merge, normalize
from setlist.schemas import ARTIST_BATCH, DIMENSIONS, PLAYLIST_PAGE, SPECS, with_artist_ids_only
from setlist.sources.files import (
    materialize_table,
    new_run_dir,
    read_artist_batches,
    read_playlist_pages,
    read_seed,
    read_source,
    read_table,
    table_path,
)
from setlist.sources.warehouse import Warehouse, run_concurrently


class Landed:
    """Landed pages and artist batches of ``root`` (optionally one day) and what derives from them.

    Derived frames are built once per instance so that one query's plan shares
    the same document subplans.
    """

    def __init__(self, spark: SparkSession, root: str, ds: str | None = None,
                 pages: DataFrame | None = None, batches: DataFrame | None = None):
        self.spark = spark
        self.root = root
        self.pages = pages if pages is not None else read_playlist_pages(spark, root)
        self.batches = batches if batches is not None else read_artist_batches(spark, root)
        self.ds = ds
        if ds is not None:
            day = F.lit(ds).cast("date")
            self.pages = self.pages.where(F.col("ds") == day)
            self.batches = self.batches.where(F.col("ds") == day)

    @cached_property
    def days(self) -> list[str]:
        """The days that a run over these rows replaces: the one asked for, or all that landed (a few dates)."""
        if self.ds is not None:
            return [str(self.ds)]
        landed = self.pages.select("ds").union(self.batches.select("ds")).where("ds is not null").distinct()
        return sorted(r["ds"].isoformat() for r in landed.collect())

    @cached_property
    def docs(self) -> ingest.PlaylistDocuments:
        return ingest.playlist_documents(self.pages)

    @cached_property
    def adocs(self) -> ingest.ArtistDocuments:
        return ingest.artist_documents_of(self.batches, self.docs)

    @cached_property
    def flat(self) -> normalize.Flattened:
        return normalize.Flattened(lambda: self.docs, lambda: self.adocs)

    def store(self, folder: str, artists: bool = True) -> None:
        """Write the documents' headers, items and artists to ``folder`` once and derive everything else from there.

        Jobs that load several tables do this first, so the landed pages are
        stitched once, and a lost executor costs no more than reading again.
        Jobs that look at no artist response leave ``artists`` out.
        """

        def stored(made: ingest.PlaylistDocuments | ingest.ArtistDocuments, *shapes: str) -> dict[str, DataFrame]:
            kind, frames = type(made).__name__, {shape: getattr(made, shape) for shape in shapes}
            run_concurrently((lambda shape=shape: frames[shape].write.parquet(f"{folder}/{kind}/{shape}", compression="zstd")) for shape in frames)
            return {shape: self.spark.read.schema(df.schema).parquet(f"{folder}/{kind}/{shape}") for shape, df in frames.items()}

        self.docs = replace(self.docs, **stored(self.docs, "headers", "items"))
        if artists:
            self.adocs = replace(self.adocs, **stored(self.adocs, "headers", "entries"))

    def merged(self, table: str, target: DataFrame) -> DataFrame:
        """``target`` with the landed rows merged in; of a daily fact only the landed days are compared and moved."""
        spec = SPECS[table]
        if not spec.partition_by:
            return merge.upsert(target, self.flat[table], spec)
        touched = F.col(spec.partition_by[0]).cast("string").isin(self.days)
        kept = target.where(~touched).select(*spec.columns)
        return kept.unionByName(merge.upsert(target.where(touched), self.flat[table], spec))


# ---------------------------------------------------------------------------
# Documents


def stitch_playlist_pages(spark: SparkSession, root: str) -> DataFrame:
    """Each playlist's daily document rebuilt from its landed pages."""
    return ingest.stitched_documents(Landed(spark, root).docs)


def playlist_artist_ids(spark: SparkSession, root: str) -> DataFrame:
    """Distinct album artist ids of each document in first-seen order."""
    return ingest.playlist_artist_ids(Landed(spark, root).docs)


def artist_id_batches(spark: SparkSession, root: str) -> DataFrame:
    """Each document's artist ids cut into lookup batches of at most 50."""
    return ingest.artist_id_batches(ingest.playlist_artist_ids(Landed(spark, root).docs))


def merge_artist_batches(spark: SparkSession, root: str) -> DataFrame:
    """One merged artist document per playlist document."""
    return ingest.artist_documents(Landed(spark, root).adocs)


def page_completeness_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: pages and items landed against the header's promise."""
    landed = Landed(spark, root)
    return ingest.page_completeness(landed.pages, landed.docs)


def plan_repeat_requests(spark: SparkSession, root: str) -> DataFrame:
    """The API requests to send again so that every landed document becomes complete.

    Of items and artists only the artist ids are read, so nothing else of them moves.
    """
    pages = read_table(spark, root, "playlist_pages", with_artist_ids_only(PLAYLIST_PAGE))
    batches = read_table(spark, root, "artist_batches", with_artist_ids_only(ARTIST_BATCH))
    landed = Landed(spark, root, pages=pages, batches=batches)
    return ingest.repeat_requests(landed.pages, landed.docs, landed.adocs)


def late_landing_report(spark: SparkSession, root: str) -> DataFrame:
    """Per source and landed day: late rows, worst delay and repeats."""
    return ingest.late_landings(read_playlist_pages(spark, root), read_artist_batches(spark, root))


# ---------------------------------------------------------------------------
# Flattened rows


def flatten_dim_playlists(spark: SparkSession, root: str) -> DataFrame:
    """Playlist dimension rows, one per document."""
    return Landed(spark, root).flat["dim_playlists"]


def flatten_fact_playlist_size(spark: SparkSession, root: str) -> DataFrame:
    """Daily playlist size and followers, one per document."""
    return Landed(spark, root).flat["fact_playlist_popularity_and_size"]


def flatten_dim_tracks(spark: SparkSession, root: str) -> DataFrame:
    """One track row per loadable item."""
    return Landed(spark, root).flat["dim_tracks"]


def flatten_dim_track_artists(spark: SparkSession, root: str) -> DataFrame:
    """One bridge row per loadable item and album artist."""
    return Landed(spark, root).flat["dim_track_artists"]


def flatten_fact_track_popularity(spark: SparkSession, root: str) -> DataFrame:
    """One daily popularity row per loadable item."""
    return Landed(spark, root).flat["fact_track_popularity"]


def flatten_dim_artists(spark: SparkSession, root: str) -> DataFrame:
    """One artist row per loadable artist entry."""
    return Landed(spark, root).flat["dim_artists"]


def flatten_dim_artist_genres(spark: SparkSession, root: str) -> DataFrame:
    """One row per loadable artist entry and genre."""
    return Landed(spark, root).flat["dim_artist_genres"]


def flatten_fact_artist_popularity(spark: SparkSession, root: str) -> DataFrame:
    """One daily popularity row per loadable artist entry."""
    return Landed(spark, root).flat["fact_artist_popularity"]


# ---------------------------------------------------------------------------
# Upserts of all landed days into the stored warehouse


def _upsert(spark: SparkSession, root: str, table: str, warehouse_root: str | None) -> DataFrame:
    """Merge all landed days into the table that ``warehouse_root`` holds, or into a new one that begins as that of ``root``.

    A table that exists is replaced only when its new version is complete, and of
    a daily fact only the landed dates are rewritten.
    """
    spec, landed = SPECS[table], Landed(spark, root)
    wh = Warehouse(spark, warehouse_root or f"{new_run_dir(spark, 'upsert')}/warehouse")
    if wh.exists(spec):
        wh.upsert(spec, landed.flat[table])
    else:
        wh.replace(spec, landed.merged(table, read_source(spark, root, spec)))
    return wh.read(spec)


def upsert_dim_playlists(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """dim_playlists after merging every landed day."""
    return _upsert(spark, root, "dim_playlists", warehouse_root)


def upsert_dim_tracks(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """dim_tracks after merging every landed day."""
    return _upsert(spark, root, "dim_tracks", warehouse_root)


def upsert_dim_track_artists(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """dim_track_artists after merging every landed day."""
    return _upsert(spark, root, "dim_track_artists", warehouse_root)


def upsert_dim_artists(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """dim_artists after merging every landed day."""
    return _upsert(spark, root, "dim_artists", warehouse_root)


def upsert_dim_artist_genres(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """dim_artist_genres after merging every landed day."""
    return _upsert(spark, root, "dim_artist_genres", warehouse_root)


def upsert_fact_playlist_size(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """fact_playlist_popularity_and_size after merging every landed day."""
    return _upsert(spark, root, "fact_playlist_popularity_and_size", warehouse_root)


def upsert_fact_track_popularity(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """fact_track_popularity after merging every landed day."""
    return _upsert(spark, root, "fact_track_popularity", warehouse_root)


def upsert_fact_artist_popularity(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """fact_artist_popularity after merging every landed day."""
    return _upsert(spark, root, "fact_artist_popularity", warehouse_root)


def dimension_change_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each dimension key touched by the landed days: insert, update or unchanged."""
    landed = Landed(spark, root)
    targets = {s.name: read_source(spark, root, s) for s in DIMENSIONS}
    return merge.dimension_change_audit(targets, landed.flat)


def load_genre_seed(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Store the distinct seed rows as a table, flagging ``(playlist_id, track_genre)`` pairs mapped to several categories.

    Null ``track_genre`` values group together, and a null category counts as
    one more distinct category.
    """
    seed = read_seed(spark, table_path(root, "genre_categories")).distinct()
    per_key = seed.groupBy(F.col("playlist_id").alias("_p"), F.col("track_genre").alias("_g")).agg(
        (F.count_distinct("genre_category") + F.max(F.col("genre_category").isNull().cast("int"))).alias("_c")
    )
    matched = seed.join(
        per_key, F.col("playlist_id").eqNullSafe(F.col("_p")) & F.col("track_genre").eqNullSafe(F.col("_g"))
    )
    flagged = matched.select("playlist_id", "track_genre", "genre_category", (F.col("_c") > 1).alias("repeated_key"))
    return materialize_table(flagged, f"{out_root or new_run_dir(spark, 'seed')}/genre_categories")
