"""Jobs that store what the daily upserts do not keep, or that take data out for good.

Each writes its tables to a folder on shared storage (a new one unless given)
and returns what it stored or a report of it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setlist.operators import history, ingest, merge
from setlist.plans.insights import per_day
from setlist.plans.landing import Landed
from setlist.plans.models import genre_seed, warehouse_tables
from setlist.schemas import SPECS
from setlist.sources.files import materialize_table, new_run_dir, read_artist_batches, read_playlist_pages
from setlist.sources.warehouse import run_concurrently

# Columns whose changes start a new version; figures that move daily are in the fact tables.
VERSIONED = {
    "dim_playlists": ["playlist_name", "playlist_description", "playlist_owner_id"],
    "dim_tracks": [
        "track_name", "track_album_id", "track_album_name", "track_artist_id", "track_artist_name", "track_additional_artists",
    ],
    "dim_artists": ["artist_name", "artist_genres"],
}


def build_playlist_track_memberships(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Store which playlists list which tracks, and since when; ``dim_tracks`` names one playlist per track."""
    out = out_root or new_run_dir(spark, "memberships")
    return materialize_table(history.track_memberships(Landed(spark, root).docs), f"{out}/playlist_track_memberships")


def build_playlist_track_stints(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Store each track's stays in each playlist, told apart by the documents that prove it was gone."""
    out, pages = out_root or new_run_dir(spark, "stints"), read_playlist_pages(spark, root)
    whole = ingest.page_completeness(pages, ingest.playlist_documents(pages))
    return materialize_table(history.track_stints(ingest.document_tracks(pages), whole), f"{out}/playlist_track_stints")


def build_dimension_history(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Store every version of playlists, tracks and artists with its dates; report the versions."""
    out = out_root or new_run_dir(spark, "history")
    landed, stored = Landed(spark, root), warehouse_tables(spark, root)
    versions = []
    for name, tracked in VERSIONED.items():
        daily = merge.latest_by_key(landed.flat[name], per_day(SPECS[name], tracked))
        table = materialize_table(history.dimension_versions(stored[name], daily, SPECS[name], tracked), f"{out}/{name}_history")
        versions.append(table.drop(*tracked))
    return reduce(DataFrame.unionByName, versions)


def erase_playlist_owner(spark: SparkSession, root: str, owner_id: str | None = None, out_root: str | None = None) -> DataFrame:
    """Write the tables without one owner's playlists and report the rows removed, changed and left.

    ``owner_id`` defaults to the smallest stored one.  The tables under ``root``
    stay as they are.  Tracks stay too, but forget the playlist that listed them.
    """
    out = out_root or new_run_dir(spark, "erased")
    wh = warehouse_tables(spark, root)
    pages, playlists = read_playlist_pages(spark, root), wh["dim_playlists"]
    owner = F.lit(owner_id or playlists.agg(F.min("playlist_owner_id")).first()[0])
    owned = (
        pages.where(F.col("owner.id") == owner).select(F.col("id").alias("playlist_id"))
        .union(playlists.where(F.col("playlist_owner_id") == owner).select("playlist_id"))
        .distinct()
    )
    owned = F.broadcast(owned)  # the playlist ids of one owner, so that no landed response has to move
    given = {
        "playlist_pages": pages,
        "artist_batches": read_artist_batches(spark, root),
        "genre_categories": genre_seed(spark, root),
        **{t: wh[t] for t in ("dim_playlists", "fact_playlist_popularity_and_size", "dim_tracks")},
    }
    cleaned = {}
    for name, df in given.items():
        key = "id" if name == "playlist_pages" else "playlist_id"
        if name == "dim_tracks":
            about = ("playlist_id", "playlist_name", "track_added_to_playlist_at")
            marked = df.join(owned.withColumn("_owned", F.lit(True)), key, "left")
            cleaned[name] = marked.select(*(F.when(F.col("_owned").isNull(), F.col(c)).alias(c) if c in about else c for c in df.columns))
        else:
            cleaned[name] = df.join(owned.withColumnRenamed("playlist_id", key), key, "left_anti").select(df.columns)
    run_concurrently((lambda name=name: cleaned[name].write.mode("overwrite").parquet(f"{out}/{name}.parquet")) for name in cleaned)

    def counts(name: str, df: DataFrame, before: int) -> DataFrame:
        """Rows, and for tracks those that name a playlist; ``before`` is 1 for the given table, else 0."""
        named = F.count("playlist_id") if name == "dim_tracks" else F.lit(0)
        return df.agg(F.count("*").alias("n"), named.cast("long").alias("named")).select(F.lit(name).alias("table_name"), F.lit(before).alias("before"), "n", "named")

    parts = [counts(name, df, 1) for name, df in given.items()]
    parts += [counts(name, spark.read.schema(df.schema).parquet(f"{out}/{name}.parquet"), 0) for name, df in given.items()]
    sign = F.when(F.col("before") == 1, 1).otherwise(-1)
    return reduce(DataFrame.unionByName, parts).groupBy("table_name").agg(
        F.sum(sign * F.col("n")).alias("removed"),
        F.sum(sign * F.col("named")).alias("changed"),
        F.sum(F.when(F.col("before") == 0, F.col("n")).otherwise(0)).alias("remaining"),
    )
