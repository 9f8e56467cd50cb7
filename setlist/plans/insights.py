"""Insight queries over the warehouse and the landed documents.

Every public function takes ``(spark, root)`` and returns a lazy DataFrame
(the learned and graph queries run their fitting or iteration when called).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from setlist.functions import BLANK_GENRE, UNCATEGORIZED, default_label
from setlist.operators import analytics, history, ingest, learning, marts, merge, recommend, standing
from setlist.plans.landing import Landed
from setlist.plans.models import build_models, genre_seed, warehouse_tables
from setlist.schemas import SPECS, TableSpec
from setlist.sources.files import new_run_dir, read_playlist_pages


def track_popularity_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per track: how its popularity moved across the stored daily history."""
    return analytics.popularity_trend(warehouse_tables(spark, root)["fact_track_popularity"])


def artist_follower_growth(spark: SparkSession, root: str) -> DataFrame:
    """Per artist: follower growth between the first and last stored day."""
    return analytics.follower_growth(warehouse_tables(spark, root)["fact_artist_popularity"])


def playlist_track_churn(spark: SparkSession, root: str) -> DataFrame:
    """Per playlist and landed day: tracks added, removed and kept since its previous document."""
    pages = read_playlist_pages(spark, root)
    return analytics.track_churn(ingest.document_tracks(pages).checkpoint(), ingest.playlist_documents(pages).keys)


def playlist_daily_changes(spark: SparkSession, root: str) -> DataFrame:
    """Daily change in playlist size and followers over stored and landed days."""
    landed = Landed(spark, root)
    spec = SPECS["fact_playlist_popularity_and_size"]
    series = landed.merged(spec.name, warehouse_tables(spark, root)[spec.name])
    return analytics.daily_changes(series)


def top_tracks_per_playlist(spark: SparkSession, root: str) -> DataFrame:
    """Top 10 tracks of each playlist by latest popularity."""
    return analytics.top_tracks(warehouse_tables(spark, root)["dim_tracks"], 10)


def genre_seed_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per playlist: how many of its tracks' genres the seed maps, and which it does not."""
    wh = warehouse_tables(spark, root)
    seed = genre_seed(spark, root)
    return analytics.seed_coverage(build_models(wh, seed)["track_genres"], seed)


def genre_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Artists holding each pair of genres together."""
    return analytics.genre_pairs(warehouse_tables(spark, root)["dim_artist_genres"])


def _latest_track_sets(spark: SparkSession, root: str) -> DataFrame:
    """Each playlist's distinct track ids in its latest landed document, as ``(set_id, member)``, stored once."""
    tracks = ingest.document_tracks(read_playlist_pages(spark, root), latest=True)
    return tracks.select(F.col("id").alias("set_id"), F.col("track_id").alias("member")).checkpoint()


def similar_playlists(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of playlists whose latest track sets have Jaccard similarity of at least 0.5."""
    pairs = analytics.similar_sets(_latest_track_sets(spark, root), 0.5)
    return pairs.select(
        F.col("a").alias("playlist_a"), F.col("b").alias("playlist_b"), "shared", F.col("jaccard").cast("double")
    )


def similar_playlists_approx(spark: SparkSession, root: str) -> DataFrame:
    """Similar playlist pairs found through MinHash buckets instead of an exact candidate search."""
    pairs = analytics.minhash_similar_sets(_latest_track_sets(spark, root), 0.5)
    return pairs.select(F.col("a").alias("playlist_a"), F.col("b").alias("playlist_b"), F.col("jaccard").cast("double"))


def recommend_playlist_tracks(spark: SparkSession, root: str) -> DataFrame:
    """For each playlist, the 10 tracks it lacks that the playlists most like it hold."""
    best = recommend.missing_members(_latest_track_sets(spark, root), 10)
    return best.select(F.col("set_id").alias("playlist_id"), "rank", F.col("member").alias("track_id"), "score")


def popularity_when_added(spark: SparkSession, root: str) -> DataFrame:
    """How popular each track was when each of its playlists added it, and how popular it is now."""
    landed, spec = _stored_documents(spark, root, artists=False), SPECS["fact_track_popularity"]
    facts = landed.merged(spec.name, warehouse_tables(spark, root)[spec.name])
    return history.popularity_when_added(history.track_memberships(landed.docs), facts)


def artist_playlist_reach(spark: SparkSession, root: str) -> DataFrame:
    """Per album artist: tracks and playlists carrying it and the mean popularity of those tracks."""
    wh = warehouse_tables(spark, root)
    return analytics.artist_reach(wh["dim_track_artists"], wh["dim_tracks"])


def per_day(spec: TableSpec, columns: list[str] | None = None) -> TableSpec:
    """The same table keyed additionally by landed day, to keep one row per key and day; of other columns only ``columns``, if given."""
    kept = [f for f in spec.schema.fields if columns is None or f.name in (*spec.keys, *columns)]
    schema = T.StructType([*kept, T.StructField("ds", T.DateType())])
    return TableSpec(spec.name, schema, ("ds", *spec.keys), spec.order_by)


def _stored_documents(spark: SparkSession, root: str, artists: bool = True) -> Landed:
    """The landed days with their documents stitched and stored once, for queries that flatten them several times."""
    landed = Landed(spark, root)
    landed.store(new_run_dir(spark, "documents"), artists)
    return landed


def daily_genre_mix_history(spark: SparkSession, root: str) -> DataFrame:
    """Per landed day and playlist: the genre category mix of that day's own documents."""
    flat = _stored_documents(spark, root).flat
    day = {
        t: merge.latest_by_key(flat[t], per_day(SPECS[t], used))
        for t, used in (("dim_tracks", ["playlist_id"]), ("dim_track_artists", ["track_artist_order"]), ("dim_artist_genres", ["artist_genre_order"]))
    }
    t = day["dim_tracks"].select("ds", "track_id", "playlist_id")
    b = day["dim_track_artists"].select("ds", "track_id", "track_artist_id")
    g = day["dim_artist_genres"].select("ds", F.col("artist_id").alias("track_artist_id"), "artist_genre")
    # all of these grow with the data, so none is broadcast
    rows = t.join(b.hint("merge"), ["ds", "track_id"], "left").join(g.hint("merge"), ["ds", "track_artist_id"], "left")
    rows = rows.withColumn("track_genre", default_label("artist_genre", BLANK_GENRE))
    seed = genre_seed(spark, root).select("playlist_id", "track_genre", "genre_category")
    cat = rows.join(seed.hint("merge"), ["playlist_id", "track_genre"], "left").withColumn(
        "genre_category", default_label("genre_category", UNCATEGORIZED)
    )
    return analytics.day_genre_mix(cat)


def category_track_totals(spark: SparkSession, root: str) -> DataFrame:
    """Distinct tracks by landed day, playlist and genre category, with totals at every level."""
    flat = _stored_documents(spark, root).flat
    return marts.category_track_totals(flat["dim_track_artists"], flat["dim_artist_genres"], genre_seed(spark, root))


def distinct_tracks_per_genre_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct tracks whose album artists carry each genre."""
    wh = warehouse_tables(spark, root)
    return analytics.distinct_tracks_per_genre(wh["dim_artist_genres"], wh["dim_track_artists"])


def popularity_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of track popularity per stored day."""
    return analytics.popularity_quantiles(warehouse_tables(spark, root)["fact_track_popularity"])


def artist_collaboration_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of artists linked by shared tracks."""
    return analytics.collaboration_components(warehouse_tables(spark, root)["dim_track_artists"])


def artist_genre_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Artists clustered by their genre sets for playlist curation."""
    return learning.artist_clusters(warehouse_tables(spark, root)["dim_artist_genres"])


def genre_category_suggestion(spark: SparkSession, root: str) -> DataFrame:
    """A suggested category for each genre a playlist's seed leaves unmapped."""
    wh = warehouse_tables(spark, root)
    seed = genre_seed(spark, root)
    genres = build_models(wh, seed)["track_genres"].select("playlist_id", "track_genre").distinct()
    unmapped = genres.join(seed.select("playlist_id", "track_genre"), ["playlist_id", "track_genre"], "left_anti")
    return learning.suggest_categories(seed, unmapped)


def track_popularity_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each track's popularity forecast for the next day from its stored history."""
    return learning.forecast_popularity(warehouse_tables(spark, root)["fact_track_popularity"])


def track_popularity_shifts(spark: SparkSession, root: str) -> DataFrame:
    """The day on which each track's popularity shifted most, and how clear the shift is."""
    spec = SPECS["fact_track_popularity"]
    return analytics.popularity_shifts(Landed(spark, root).merged(spec.name, warehouse_tables(spark, root)[spec.name]))


def artist_standing(spark: SparkSession, root: str) -> DataFrame:
    """Artists rated by their place in the network of playlists, tracks and artists of the latest documents."""
    pages = read_playlist_pages(spark, root)
    latest = pages.where("tracks is not null").groupBy("id").agg(F.max("ds").alias("ds"))
    rows = Landed(spark, root, pages=pages.join(latest, ["id", "ds"], "left_semi")).flat["dim_track_artists"]
    rows = rows.select("playlist_id", "track_id", "track_artist_id").checkpoint()
    links = [rows.select(F.concat(F.lit(kind), c).alias("node"), F.col("track_id").alias("member")) for kind, c in (("p", "playlist_id"), ("a", "track_artist_id"))]
    rated = standing.network_standing(links[0].unionByName(links[1]).distinct()).where(F.col("node").startswith("a"))
    return rated.select(F.expr("substring(node, 2)").alias("artist_id"), "standing")


def duplicate_artists(spark: SparkSession, root: str) -> DataFrame:
    """Artists that are probably stored under several ids."""
    wh = warehouse_tables(spark, root)
    return recommend.duplicate_artists(wh["dim_artists"], wh["dim_track_artists"])


def genre_rules(spark: SparkSession, root: str) -> DataFrame:
    """Genres that imply another genre, with the categories that the seed gives the latter."""
    return analytics.genre_rules(warehouse_tables(spark, root)["dim_artist_genres"], genre_seed(spark, root))


def playlist_owner_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per playlist owner: playlists crawled, tracks, items landed and followers on each playlist's latest day."""
    return analytics.owner_summary(Landed(spark, root).docs.headers)


def category_popularity_history(spark: SparkSession, root: str) -> DataFrame:
    """Per stored day and genre category: its tracks and their mean popularity."""
    wh = warehouse_tables(spark, root)
    categorized = build_models(wh, genre_seed(spark, root))["categorized_track_genres"]
    return history.category_popularity(categorized, wh["fact_track_popularity"])


def genre_spelling_repairs(spark: SparkSession, root: str) -> DataFrame:
    """Genres written in several ways, with the spelling to use."""
    return history.genre_spellings(warehouse_tables(spark, root)["dim_artist_genres"], genre_seed(spark, root))
