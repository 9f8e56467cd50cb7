"""Plan shape: no Python in the hot path, no single-task windows, pruned scans."""

import re

import pytest

from conftest import data_dir
from setlist.operators.quality import quality_report
from setlist.plans import insights, landing, modeling
from setlist.plans.models import build_models, genre_seed, materialize_models, warehouse_tables
from setlist.schemas import SPECS
from setlist.sources.files import read_source


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _model(name):
    return lambda spark, root: build_models(warehouse_tables(spark, root), genre_seed(spark, root))[name]


def _merged_tracks(spark, root):
    return landing.Landed(spark, root).merged("dim_tracks", read_source(spark, root, SPECS["dim_tracks"]))


@pytest.mark.parametrize(
    "query",
    [_merged_tracks, landing.flatten_dim_artist_genres, _model("playlist_genre_summary"),
     _model("artist_summary"), modeling.playlist_genre_summary_by_playlist],
)
def test_no_python_and_no_unpartitioned_window(spark, query):
    plan = _plan(query(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # a window without partition keys would run in one task; global aggregates of partial sums are fine
    assert not re.search(r"Window \[[^\n]*\], \[\], ", plan)


@pytest.mark.parametrize("query", [_model("categorized_track_genres"), modeling.playlist_genre_summary_by_playlist, insights.daily_genre_mix_history])
def test_genres_and_seed_are_not_broadcast(spark, query):
    """Their compressed files look small long after their rows have outgrown one machine's memory."""
    plan = _plan(query(spark, data_dir("sf0.001")))
    collected = [part for part in plan.split("BroadcastExchange")[1:] if re.search(r"artist_genre#|genre_categories", part.split("Join")[0])]
    assert "SortMergeJoin" in plan and not collected


def test_staging_scan_reads_only_needed_columns(spark):
    plan = _plan(_model("track_genres")(spark, data_dir("sf0.001")))
    # the track scan needs three columns of thirteen
    assert "track_album_name" not in plan


def test_quality_report_reads_stored_models(spark, scratch):
    """Each model is built once, so the report only aggregates stored tables."""
    root = data_dir("sf0.001")
    tables = warehouse_tables(spark, root)
    plan = _plan(quality_report(tables, materialize_models(spark, tables, genre_seed(spark, root), scratch)))
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan


@pytest.mark.parametrize("query", [modeling.track_genres, modeling.quality_report, landing.upsert_dim_playlists, landing.upsert_fact_playlist_size])
def test_models_and_upserts_are_returned_as_stored(spark, scratch, query):
    df = query(spark, data_dir("sf0.001"), scratch)
    assert df.inputFiles() and all(scratch in f for f in df.inputFiles())
    assert "Exchange" not in _plan(df)


def test_views_are_published_without_a_copy(spark):
    df = modeling.playlist_genre_view(spark, data_dir("sf0.001"))
    assert spark.table("playlist_genre_view").columns == df.columns
    assert df.inputFiles() and all(data_dir("sf0.001") in f for f in df.inputFiles())


def test_an_upsert_run_again_leaves_other_dates_in_place(spark, scratch):
    def files():
        return set(landing.upsert_fact_playlist_size(spark, data_dir("sf0.001"), scratch).inputFiles())

    first, second = files(), files()
    dates = {f.split("date=")[1][:10] for f in first - second}
    assert first & second and dates == {f"2026-10-0{k}" for k in range(1, 6)}
