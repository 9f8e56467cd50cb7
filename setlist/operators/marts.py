"""Models over the warehouse tables: staging, genre joins, aggregates, summaries and views.

The chain answers "what share of each playlist does each genre category make
up?" and "which genres do each track and artist carry?".  A track inherits
every genre of every album artist (two artists sharing a genre count it twice),
the playlist's seed maps genres to categories, and anything missing becomes
``(blank)`` or ``(uncategorized)``.

Scale notes:
- The seed and the genres and artists of tracks grow with the data, and a few MB
  of compressed files can hold millions of their rows.  They are joined by a
  shuffle (``merge`` hint), never collected to be broadcast; AQE splits skewed
  keys (the compilation artist, the editorial playlist) across tasks.  Only
  totals are left to AQE, which broadcasts them when they are small at run time.
- Totals "over all playlists" are a scalar subquery, never an unpartitioned
  window, and category totals are an aggregate joined back.
- Sorted sets are ``collect_set`` aggregates, which combine map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from setlist.functions import (
    BLANK_GENRE,
    UNCATEGORIZED,
    default_label,
    share,
    sorted_set,
    surrogate_key,
)
from setlist.schemas import SPECS, TableSpec

# ---------------------------------------------------------------------------
# Staging


def stage_passthrough(df: DataFrame, spec: TableSpec) -> DataFrame:
    """The table's declared columns, unchanged."""
    return df.select(*spec.columns)


def stage_keyed(df: DataFrame, spec: TableSpec) -> DataFrame:
    """The declared columns behind a leading ``table_id`` surrogate key of the composite key."""
    return df.select(surrogate_key(*spec.keys).alias("table_id"), *spec.columns)


STAGED_WITH_KEY = (
    "dim_artist_genres",
    "dim_track_artists",
    "fact_track_popularity",
    "fact_artist_popularity",
    "fact_playlist_popularity_and_size",
)


def stage(df: DataFrame, table: str) -> DataFrame:
    spec = SPECS[table]
    return stage_keyed(df, spec) if table in STAGED_WITH_KEY else stage_passthrough(df, spec)


# ---------------------------------------------------------------------------
# Genre joins


def track_genres(tracks: DataFrame, track_artists: DataFrame, artist_genres: DataFrame, built: Column) -> DataFrame:
    """Every track with each genre of each of its album artists.

    The track's own ``track_artist_id`` is dropped; the bridge's is used.  A
    track without bridge rows keeps one row with a null artist, and an artist
    without genres one row; both get the genre ``(blank)``.
    """
    t = tracks.select("track_id", "playlist_id", "playlist_name")
    b = track_artists.select("track_id", "track_artist_id")
    g = artist_genres.select(F.col("artist_id").alias("track_artist_id"), "artist_genre")
    joined = t.join(b.hint("merge"), "track_id", "left").join(g.hint("merge"), "track_artist_id", "left")
    genre = default_label("artist_genre", BLANK_GENRE)
    return joined.select(
        surrogate_key(F.col("playlist_id"), F.col("track_id"), F.col("track_artist_id"), genre).alias("table_id"),
        "playlist_id",
        "playlist_name",
        "track_id",
        genre.alias("track_genre"),
        "track_artist_id",
        built.alias("table_created_at"),
    )


def categorize_genres(genres: DataFrame, seed: DataFrame) -> DataFrame:
    """Attach the category the playlist's seed gives each genre, or ``(uncategorized)``.

    Matching is exact on ``(playlist_id, track_genre)``; a key repeated in the
    seed repeats the row, which the uniqueness check on ``table_id`` reports.
    """
    s = seed.select("playlist_id", "track_genre", "genre_category")
    return genres.join(s.hint("merge"), ["playlist_id", "track_genre"], "left").select(
        "table_id",
        "playlist_id",
        "playlist_name",
        "track_id",
        "track_genre",
        "track_artist_id",
        default_label("genre_category", UNCATEGORIZED).alias("genre_category"),
        "table_created_at",
    )


# ---------------------------------------------------------------------------
# Aggregates


def playlist_genre_counts(categorized: DataFrame, built: Column, scope: str = "global") -> DataFrame:
    """Genre rows per playlist and genre, with category and grand totals.

    ``scope="global"`` takes both totals over all playlists (the grand total is
    a scalar subquery evaluated once; category totals are a small aggregate
    joined back) and does not output ``playlist_id``.  ``scope="playlist"``
    takes them within each playlist, keeps ``playlist_id`` and keys
    ``table_id`` by it, so a playlist's rows do not change when others are added.
    """
    if scope not in ("global", "playlist"):
        raise ValueError("scope must be 'global' or 'playlist'")
    counts = categorized.groupBy("playlist_id", "playlist_name", "track_genre", "genre_category").agg(
        F.count("*").alias("genre_count")
    )
    if scope == "playlist":
        # per-playlist totals joined back null-safely, so tracks without a playlist keep theirs
        cat_totals = counts.groupBy(F.col("playlist_id").alias("_p"), F.col("genre_category").alias("_c")).agg(
            F.sum("genre_count").cast("long").alias("genre_category_count")
        )
        totals = counts.groupBy(F.col("playlist_id").alias("_q")).agg(
            F.sum("genre_count").cast("long").alias("total_genres_count")
        )
        joined = counts.join(
            cat_totals, F.col("playlist_id").eqNullSafe(F.col("_p")) & (F.col("genre_category") == F.col("_c"))
        ).join(totals, F.col("playlist_id").eqNullSafe(F.col("_q")))
        return joined.select(
            surrogate_key("playlist_id", "track_genre").alias("table_id"),
            "playlist_id",
            "playlist_name",
            "track_genre",
            "genre_category",
            F.col("genre_count").cast("long").alias("genre_count"),
            "genre_category_count",
            "total_genres_count",
            built.alias("table_created_at"),
        )
    cat_totals = counts.groupBy("genre_category").agg(F.sum("genre_count").cast("long").alias("genre_category_count"))
    grand = counts.select(F.sum("genre_count").cast("long")).scalar()
    # genre_category is never null here (unmatched genres are labelled), so a plain equi-join is exact
    return counts.join(cat_totals, "genre_category", "left").select(
        surrogate_key("playlist_id", "track_genre").alias("table_id"),
        "playlist_name",
        "track_genre",
        "genre_category",
        F.col("genre_count").cast("long").alias("genre_count"),
        "genre_category_count",
        grand.alias("total_genres_count"),
        built.alias("table_created_at"),
    )


def playlist_category_rollup(counts: DataFrame, built: Column) -> DataFrame:
    """Genre counts rolled up to categories per playlist name, with the sorted sub-genres."""
    return counts.groupBy(
        "playlist_name", "genre_category", "genre_category_count", "total_genres_count"
    ).agg(sorted_set("track_genre").alias("genre_category_sub_genres")).select(
        surrogate_key("playlist_name", "genre_category").alias("table_id"),
        "playlist_name",
        "genre_category",
        "genre_category_count",
        "total_genres_count",
        "genre_category_sub_genres",
        built.alias("table_created_at"),
    )


def playlist_genre_summary(rollup: DataFrame, built: Column) -> DataFrame:
    """Each category's count and its share of all genre rows, rounded half away from zero."""
    return rollup.select(
        "table_id",
        "playlist_name",
        "genre_category",
        "genre_category_count",
        share("genre_category_count", "total_genres_count").alias("genre_category_pct"),
        "genre_category_sub_genres",
        built.alias("table_created_at"),
    )


def playlist_genre_view(summary: DataFrame) -> DataFrame:
    """The summary without its key and build time."""
    return summary.select(
        "playlist_name",
        "genre_category",
        "genre_category_count",
        "genre_category_pct",
        "genre_category_sub_genres",
    )


def genre_mix_by_playlist(categorized: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Category mix within each playlist: counts, the playlist's total, share and sub-genres.

    Per-playlist totals are an aggregate joined back, so each playlist's rows
    depend on that playlist only.  ``extra_keys`` (such as ``ds``) refine the grouping.
    """
    keys = [*extra_keys, "playlist_id"]
    per_cat = categorized.groupBy(*keys, "genre_category").agg(
        F.count("*").cast("long").alias("genre_category_count"),
        sorted_set("track_genre").alias("genre_category_sub_genres"),
    )
    totals = categorized.groupBy(*[F.col(k).alias(f"_t_{k}") for k in keys]).agg(
        F.count("*").cast("long").alias("total_genres_count")
    )
    # null-safe: tracks without a playlist form a group of their own and keep their total
    on = None
    for k in keys:
        cond = F.col(k).eqNullSafe(F.col(f"_t_{k}"))
        on = cond if on is None else on & cond
    return per_cat.join(totals, on).select(
        *keys,
        "genre_category",
        "genre_category_count",
        "total_genres_count",
        share("genre_category_count", "total_genres_count").alias("genre_category_pct"),
        "genre_category_sub_genres",
    )


def track_genre_sets(categorized: DataFrame, built: Column) -> DataFrame:
    """Per track: the sorted distinct categories and sub-genres it inherits (independent lists)."""
    return categorized.groupBy("playlist_id", "playlist_name", "track_id").agg(
        sorted_set("genre_category").alias("genre_categories"),
        sorted_set("track_genre").alias("genre_category_sub_genres"),
    ).withColumn("table_created_at", built)


def artist_genre_sets(categorized: DataFrame, built: Column) -> DataFrame:
    """Per playlist and album artist: the sorted distinct categories and sub-genres."""
    return categorized.groupBy(
        "playlist_id", "playlist_name", F.col("track_artist_id").alias("artist_id")
    ).agg(
        sorted_set("genre_category").alias("genre_categories"),
        sorted_set("track_genre").alias("genre_category_sub_genres"),
    ).withColumn("table_created_at", built)


# ---------------------------------------------------------------------------
# Presentation


def track_summary(tracks: DataFrame, sets: DataFrame) -> DataFrame:
    """Each track with names, playlist, inherited categories and sub-genres and latest popularity."""
    s = sets.select("track_id", "genre_categories", "genre_category_sub_genres")
    return tracks.join(s, "track_id", "left").select(
        "playlist_id",
        "playlist_name",
        "track_id",
        "track_name",
        "track_artist_name",
        "track_album_name",
        "genre_categories",
        "genre_category_sub_genres",
        "track_popularity",
    )


def artist_summary(sets: DataFrame, artists: DataFrame, built: Column) -> DataFrame:
    """Each playlist's album artists with name, categories, sub-genres and latest popularity."""
    a = artists.select("artist_id", "artist_name", "artist_popularity")
    return sets.join(a, "artist_id", "left").select(
        "playlist_id",
        "playlist_name",
        "artist_id",
        "artist_name",
        "genre_categories",
        "genre_category_sub_genres",
        "artist_popularity",
        built.alias("table_created_at"),
    )


def global_position(df: DataFrame, order: list[Column]) -> DataFrame:
    """Add ``position``, the 1-based rank of each row in ``order`` (which must be total).

    ``row_number`` over an unpartitioned window would send every row to one task.
    Instead the rows are range-partitioned and sorted, each partition is
    numbered locally, and a running sum over the (few) per-partition counts
    gives each partition's offset.  The sorted, tagged rows are checkpointed to
    the shared checkpoint folder first, so both passes see the same partitions
    even if an executor is lost.
    """
    tagged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
    ).checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), 33)
    local = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    counts = tagged.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    # one row per partition: bounded by the partition count, so broadcasting it is safe
    out = tagged.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return out.withColumn("position", (F.col("_off") + local + 1).cast("int")).drop("_part", "_off", "_mid")


def tracks_by_popularity(summary: DataFrame) -> DataFrame:
    """Track summaries without ids, most popular first (nulls first), ties by track id."""
    ranked = global_position(summary, [F.col("track_popularity").desc_nulls_first(), F.col("track_id").asc()])
    return ranked.select(
        "position",
        "playlist_name",
        "track_name",
        "track_artist_name",
        "track_album_name",
        "genre_categories",
        "genre_category_sub_genres",
        "track_popularity",
    )


def artists_by_popularity(summary: DataFrame) -> DataFrame:
    """Artist summaries without ids and build time, most popular first (nulls first)."""
    ranked = global_position(
        summary,
        [
            F.col("artist_popularity").desc_nulls_first(),
            F.col("artist_id").asc_nulls_first(),
            F.col("playlist_id").asc_nulls_first(),
            F.col("playlist_name").asc_nulls_first(),
        ],
    )
    return ranked.select(
        "position",
        "playlist_name",
        "artist_name",
        "genre_categories",
        "genre_category_sub_genres",
        "artist_popularity",
    )


def category_track_totals(bridge: DataFrame, artist_genres: DataFrame, seed: DataFrame) -> DataFrame:
    """Distinct tracks by day, playlist and genre category, and by every choice of these; null means all.

    ``bridge`` and ``artist_genres`` are the flattened rows of the landed days,
    ``seed`` gives genres their categories within a playlist.  A track counts
    once in each row that it belongs to, so totals can be less than their parts.

    Entries are first cut down to distinct tracks of a day, playlist and
    category, and dealt out by track.  All levels then drop a track's repeats where
    it lies, so only their counts move on.
    """
    day = ["ds", "playlist_id", "track_artist_id"]
    genres = artist_genres.where("artist_genre is not null").select(
        "ds", "playlist_id", F.col("artist_id").alias("track_artist_id"), F.col("artist_genre").alias("track_genre")
    )
    entries = bridge.select(*day, "track_id").distinct().join(genres.distinct(), day, "left")
    labelled = entries.withColumn("track_genre", default_label("track_genre", BLANK_GENRE))
    categories = seed.select("playlist_id", "track_genre", "genre_category").distinct()
    levels = ["ds", "playlist_id", "genre_category"]
    found = labelled.join(categories, ["playlist_id", "track_genre"], "left").withColumn(
        "genre_category", default_label("genre_category", UNCATEGORIZED)
    )
    rows = found.select(*levels, "track_id").distinct().repartition("track_id")
    choices = [
        F.struct(F.lit(choice).alias("_choice"), *(F.when(F.lit(choice >> i & 1 == 1), F.col(c)).alias(c) for i, c in enumerate(levels)))
        for choice in range(2 ** len(levels))
    ]
    once = rows.select("track_id", F.explode(F.array(*choices)).alias("_at")).select("track_id", "_at.*").distinct()
    return once.groupBy("_choice", *levels).agg(F.count("track_id").alias("tracks")).drop("_choice")
