"""Flattening playlist and artist documents into the eight warehouse table shapes.

Each function returns the table's columns plus the identifying columns of the
source row (``playlist_id``, ``ds`` and a ``position``), which the upsert uses
to decide which row of a repeated key is the latest.  Nothing is filtered or
deduplicated here apart from the records that cannot be loaded (see
``ingest.item_problem``), so a track listed twice gives two rows.

All functions are narrow projections and ``posexplode``s of item- or
entry-level rows, which carry what is needed of their document: no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setlist.functions import (
    additional_artists_json,
    genres_json,
    parse_utc_instant,
    primary_artist,
    utc_wall_clock,
)
from setlist.operators.ingest import ArtistDocuments, PlaylistDocuments, loadable_items


def _updated(df: DataFrame, col: str = "last_landed_at"):
    return utc_wall_clock(df, col).alias("last_updated_at")


def flatten_dim_playlists(docs: PlaylistDocuments) -> DataFrame:
    h = docs.headers
    return h.select(
        F.col("id").alias("playlist_id"),
        "ds",
        F.col("name").alias("playlist_name"),
        F.col("description").alias("playlist_description"),
        F.col("owner_id").alias("playlist_owner_id"),
        F.col("total").alias("playlist_total_tracks"),
        F.col("followers_total").alias("playlist_total_followers"),
        F.col("external_url").alias("playlist_external_url"),
        _updated(h),
    )


def flatten_fact_playlist_size(docs: PlaylistDocuments) -> DataFrame:
    h = docs.headers
    return h.select(
        F.col("id").alias("playlist_id"),
        F.col("ds").alias("date"),
        F.col("total").alias("playlist_total_tracks"),
        F.col("followers_total").alias("playlist_total_followers"),
        _updated(h),
    )


def flatten_dim_tracks(docs: PlaylistDocuments) -> DataFrame:
    it = loadable_items(docs)
    t = F.col("item.track")
    artists = t["album"]["artists"]
    return it.select(
        F.col("id").alias("playlist_id"),
        "ds",
        "position",
        t["id"].alias("track_id"),
        t["name"].alias("track_name"),
        t["album"]["id"].alias("track_album_id"),
        t["album"]["name"].alias("track_album_name"),
        primary_artist(artists)["id"].alias("track_artist_id"),
        primary_artist(artists)["name"].alias("track_artist_name"),
        additional_artists_json(artists).alias("track_additional_artists"),
        F.col("name").alias("playlist_name"),
        parse_utc_instant(F.col("item.added_at")).alias("track_added_to_playlist_at"),
        t["popularity"].alias("track_popularity"),
        t["external_urls"]["web"].alias("track_external_url"),
        _updated(it),
    )


def flatten_dim_track_artists(docs: PlaylistDocuments) -> DataFrame:
    it = loadable_items(docs)
    exploded = it.select(
        "id",
        "ds",
        "position",
        "last_landed_at",
        F.col("item.track.id").alias("track_id"),
        F.col("item.track.name").alias("track_name"),
        F.posexplode("item.track.album.artists").alias("aidx", "artist"),
    )
    return exploded.select(
        F.col("id").alias("playlist_id"),
        "ds",
        "position",
        (F.col("aidx") + 1).cast("int").alias("track_artist_order"),
        "track_id",
        "track_name",
        F.col("artist.id").alias("track_artist_id"),
        F.col("artist.name").alias("track_artist_name"),
        _updated(exploded),
    )


def flatten_fact_track_popularity(docs: PlaylistDocuments) -> DataFrame:
    it = loadable_items(docs)
    return it.select(
        F.col("id").alias("playlist_id"),
        "ds",
        "position",
        F.col("item.track.id").alias("track_id"),
        F.col("ds").alias("date"),
        F.col("item.track.popularity").alias("track_popularity"),
        _updated(it),
    )


def loadable_entries(adocs: ArtistDocuments) -> DataFrame:
    """Artist entries that can be loaded (not null, with an id), with the document's landing time."""
    return adocs.entries.where(F.col("artist").isNotNull() & F.col("artist.id").isNotNull())


def flatten_dim_artists(adocs: ArtistDocuments) -> DataFrame:
    e = loadable_entries(adocs)
    a = F.col("artist")
    return e.select(
        "playlist_id",
        "ds",
        "position",
        a["id"].alias("artist_id"),
        a["name"].alias("artist_name"),
        genres_json(a["genres"]).alias("artist_genres"),
        a["popularity"].alias("artist_popularity"),
        a["followers"]["total"].alias("artist_total_followers"),
        a["external_urls"]["web"].alias("artist_external_url"),
        _updated(e),
    )


def flatten_dim_artist_genres(adocs: ArtistDocuments) -> DataFrame:
    e = loadable_entries(adocs)
    g = e.select(
        "playlist_id",
        "ds",
        "position",
        "last_landed_at",
        F.col("artist.id").alias("artist_id"),
        F.col("artist.name").alias("artist_name"),
        F.posexplode("artist.genres").alias("gidx", "artist_genre"),
    )
    return g.select(
        "playlist_id",
        "ds",
        "position",
        (F.col("gidx") + 1).cast("int").alias("artist_genre_order"),
        "artist_id",
        "artist_name",
        "artist_genre",
        _updated(g),
    )


def flatten_fact_artist_popularity(adocs: ArtistDocuments) -> DataFrame:
    e = loadable_entries(adocs)
    return e.select(
        "playlist_id",
        "ds",
        "position",
        F.col("artist.id").alias("artist_id"),
        F.col("ds").alias("date"),
        F.col("artist.popularity").alias("artist_popularity"),
        F.col("artist.followers.total").alias("artist_total_followers"),
        _updated(e),
    )


FLATTENERS = {
    "dim_playlists": ("docs", flatten_dim_playlists),
    "fact_playlist_popularity_and_size": ("docs", flatten_fact_playlist_size),
    "dim_tracks": ("docs", flatten_dim_tracks),
    "dim_track_artists": ("docs", flatten_dim_track_artists),
    "fact_track_popularity": ("docs", flatten_fact_track_popularity),
    "dim_artists": ("adocs", flatten_dim_artists),
    "dim_artist_genres": ("adocs", flatten_dim_artist_genres),
    "fact_artist_popularity": ("adocs", flatten_fact_artist_popularity),
}


class Flattened(Mapping):
    """The eight flattened shapes keyed by warehouse table name, each built on first access."""

    def __init__(self, docs: Callable[[], PlaylistDocuments], adocs: Callable[[], ArtistDocuments]):
        self._sources = {"docs": docs, "adocs": adocs}
        self._made: dict[str, DataFrame] = {}

    def __iter__(self) -> Iterator[str]:
        return iter(FLATTENERS)

    def __len__(self) -> int:
        return len(FLATTENERS)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._made:
            source, fn = FLATTENERS[name]
            self._made[name] = fn(self._sources[source]())
        return self._made[name]


def flatten_all(docs: PlaylistDocuments, adocs: ArtistDocuments) -> Flattened:
    """All eight flattened shapes, keyed by their warehouse table name."""
    return Flattened(lambda: docs, lambda: adocs)
