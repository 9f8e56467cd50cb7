"""Look at what a load would change for readers, before it is published."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from setlist.operators.builds import build_changes
from setlist.plans.landing import Landed
from setlist.plans.models import build_models, genre_seed, warehouse_tables
from setlist.sources.files import materialize_table, new_run_dir
from setlist.sources.warehouse import run_concurrently

# The models that readers use, with the columns by which their rows are told apart.
PUBLISHED = {
    "playlist_genre_summary": ["playlist_name", "genre_category"],
    "track_summary": ["track_id"],
    "artist_summary": ["playlist_id", "playlist_name", "artist_id"],
}
# The warehouse tables that these models are made of.
SOURCES = ("dim_tracks", "dim_track_artists", "dim_artists", "dim_artist_genres")


def published_changes(before: Mapping[str, DataFrame], after: Mapping[str, DataFrame], seed: DataFrame, work: str) -> DataFrame:
    """How the published models differ if they are built from the tables ``after`` instead of ``before``.

    The genre rows that all three models share are stored once per build, under ``work``.
    """
    builds = []
    for name, tables in (("before", before), ("after", after)):
        stored: dict[str, DataFrame] = {}
        models = build_models(tables, seed, reuse=stored)
        stored["categorized_track_genres"] = materialize_table(models["categorized_track_genres"], f"{work}/{name}/categorized_track_genres")
        builds.append({m: models[m] for m in PUBLISHED})
    return reduce(DataFrame.unionByName, (build_changes(builds[0][m], builds[1][m], m, keys) for m, keys in PUBLISHED.items()))


def compare_model_builds(spark: SparkSession, root: str) -> DataFrame:
    """What loading all landed days would change in the genre, track and artist summaries; nothing is loaded."""
    work = new_run_dir(spark, "preview")
    landed, tables = Landed(spark, root), warehouse_tables(spark, root)
    landed.store(f"{work}/documents")
    merged = {name: landed.merged(name, tables[name]) for name in SOURCES}

    def store(name: str) -> None:
        merged[name] = materialize_table(merged[name], f"{work}/tables/{name}")

    run_concurrently((lambda name=name: store(name)) for name in SOURCES)
    return published_changes(tables, merged, genre_seed(spark, root), work)
