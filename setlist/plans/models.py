"""The model build: staging, intermediate and presentation models from the warehouse tables.

``build_models`` wires the operators into the 20 models with one build time
per run.  It is lazy: nothing runs until a model is written or counted, and
Catalyst plans each model from the source scans.  ``materialize_models``
stores the 17 tables (so the three consumers of the categorized genres read a
stored table rather than recomputing the joins) and publishes the 3 views.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from setlist.operators import marts
from setlist.schemas import SPECS
from setlist.sources.files import read_seed, read_source, table_path
from setlist.sources.warehouse import run_concurrently

STAGING = {
    "stage_dim_playlists": "dim_playlists",
    "stage_dim_tracks": "dim_tracks",
    "stage_dim_artists": "dim_artists",
    "stage_dim_artist_genres": "dim_artist_genres",
    "stage_dim_track_artists": "dim_track_artists",
    "stage_fact_track_popularity": "fact_track_popularity",
    "stage_fact_artist_popularity": "fact_artist_popularity",
    "stage_fact_playlist_size": "fact_playlist_popularity_and_size",
}

TABLE_MODELS = (
    *STAGING,
    "track_genres",
    "categorized_track_genres",
    "playlist_genre_counts",
    "playlist_category_rollup",
    "track_genre_sets",
    "artist_genre_sets",
    "playlist_genre_summary",
    "track_summary",
    "artist_summary",
)
VIEW_MODELS = ("playlist_genre_view", "tracks_by_popularity", "artists_by_popularity")

# Model tables grouped so that each group reads only stored tables of earlier groups;
# the tables of one group are written concurrently.
BUILD_LEVELS = (
    tuple(STAGING),
    ("track_genres",),
    ("categorized_track_genres",),
    ("playlist_genre_counts", "track_genre_sets", "artist_genre_sets"),
    ("playlist_category_rollup", "track_summary", "artist_summary"),
    ("playlist_genre_summary",),
)


class StoredTables(Mapping):
    """The eight warehouse tables under ``root``, each scanned on first access."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self._read: dict[str, DataFrame] = {}

    def __iter__(self) -> Iterator[str]:
        return iter(SPECS)

    def __len__(self) -> int:
        return len(SPECS)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._read:
            self._read[name] = read_source(self._spark, self._root, SPECS[name])
        return self._read[name]


def warehouse_tables(spark: SparkSession, root: str) -> Mapping[str, DataFrame]:
    """The eight warehouse tables under ``root``, read with their declared schemas when first used."""
    return StoredTables(spark, root)


def genre_seed(spark: SparkSession, root: str) -> DataFrame:
    return read_seed(spark, table_path(root, "genre_categories"))


class Models(Mapping):
    """The 20 models of one build, each constructed on first access.

    Building a model builds only the models it depends on; the two ranked
    views run a job when constructed (see ``marts.global_position``), so they
    are never built unless asked for.  ``reuse`` substitutes stored versions
    of models, so later models read the stored tables.
    """

    NAMES = (*TABLE_MODELS, *VIEW_MODELS)

    def __init__(self, wh: dict[str, DataFrame], seed: DataFrame, built: Column, reuse: dict[str, DataFrame]):
        self._wh = wh
        self._seed = seed
        self._built = built
        self._reuse = reuse
        self._made: dict[str, DataFrame] = {}

    def __iter__(self) -> Iterator[str]:
        return iter(self.NAMES)

    def __len__(self) -> int:
        return len(self.NAMES)

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._reuse:
            return self._reuse[name]
        if name not in self._made:
            if name not in self.NAMES:
                raise KeyError(name)
            self._made[name] = self._make(name)
        return self._made[name]

    def _make(self, name: str) -> DataFrame:
        b = self._built
        if name in STAGING:
            table = STAGING[name]
            return marts.stage(self._wh[table], table)
        if name == "track_genres":
            return marts.track_genres(self["stage_dim_tracks"], self["stage_dim_track_artists"], self["stage_dim_artist_genres"], b)
        if name == "categorized_track_genres":
            return marts.categorize_genres(self["track_genres"], self._seed)
        if name == "playlist_genre_counts":
            return marts.playlist_genre_counts(self["categorized_track_genres"], b)
        if name == "playlist_category_rollup":
            return marts.playlist_category_rollup(self["playlist_genre_counts"], b)
        if name == "playlist_genre_summary":
            return marts.playlist_genre_summary(self["playlist_category_rollup"], b)
        if name == "playlist_genre_view":
            return marts.playlist_genre_view(self["playlist_genre_summary"])
        if name == "track_genre_sets":
            return marts.track_genre_sets(self["categorized_track_genres"], b)
        if name == "artist_genre_sets":
            return marts.artist_genre_sets(self["categorized_track_genres"], b)
        if name == "track_summary":
            return marts.track_summary(self["stage_dim_tracks"], self["track_genre_sets"])
        if name == "artist_summary":
            return marts.artist_summary(self["artist_genre_sets"], self["stage_dim_artists"], b)
        if name == "tracks_by_popularity":
            return marts.tracks_by_popularity(self["track_summary"])
        return marts.artists_by_popularity(self["artist_summary"])


def build_models(
    wh: dict[str, DataFrame],
    seed: DataFrame,
    built: Column | None = None,
    reuse: dict[str, DataFrame] | None = None,
) -> Models:
    """All 20 models, each built lazily on access.  ``reuse`` substitutes stored versions."""
    return Models(wh, seed, built if built is not None else F.current_timestamp(), reuse if reuse is not None else {})


def materialize_models(
    spark: SparkSession, wh: dict[str, DataFrame], seed: DataFrame, out_root: str
) -> dict[str, DataFrame]:
    """Store the 17 model tables under ``out_root`` in dependency order and publish the 3 views.

    The build time is fixed once for the run as a literal, so every stored
    table carries the same ``table_created_at``.
    """
    built_at = spark.sql("select current_timestamp() as t").first()["t"]
    built = F.lit(built_at).cast("timestamp")
    stored: dict[str, DataFrame] = {}
    models = build_models(wh, seed, built, reuse=stored)

    def store(name: str) -> None:
        path = table_path(out_root, name)
        models[name].write.mode("overwrite").parquet(path, compression="zstd")  # surrogate keys take half the space

    for level in BUILD_LEVELS:
        for name in level:
            models[name]  # plans are built on the driver thread, one level at a time
        run_concurrently((lambda name=name: store(name)) for name in level)
        for name in level:
            stored[name] = spark.read.parquet(table_path(out_root, name))
    final = models
    for view in VIEW_MODELS:
        final[view].createOrReplaceTempView(view)
        stored[view] = spark.table(view)
    return stored
