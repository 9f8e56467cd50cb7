"""What the current tables cannot tell: earlier versions, memberships over time and popularity by category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from setlist.functions import parse_utc_instant
from setlist.operators.ingest import PlaylistDocuments
from setlist.operators.merge import comparable
from setlist.schemas import TableSpec


def category_popularity(categorized: DataFrame, facts: DataFrame) -> DataFrame:
    """Per date and genre category: distinct tracks and their mean popularity.

    A track counts once in each of its categories; days without a popularity do not count.
    """
    tracks = categorized.select("track_id", "genre_category").distinct()
    daily = facts.where("track_popularity is not null").select("track_id", "date", "track_popularity")
    return daily.join(tracks, "track_id").groupBy("date", "genre_category").agg(
        F.count("*").alias("tracks"), F.avg("track_popularity").alias("avg_popularity")
    )


def genre_spellings(artist_genres: DataFrame, seed: DataFrame) -> DataFrame:
    """Every spelling of the genres that have several, how often it is used, and the one to prefer.

    Spellings of one genre differ only in case and white space.  The one that
    most artists carry is preferred, then the one in most playlists' seeds.
    """
    carried = artist_genres.select(F.col("artist_genre").alias("genre"), F.col("artist_id").alias("artist"), F.lit(None).cast("string").alias("playlist"))
    mapped = seed.select(F.col("track_genre").alias("genre"), F.lit(None).cast("string").alias("artist"), F.col("playlist_id").alias("playlist"))
    used = carried.unionByName(mapped).where("genre is not null").distinct().groupBy("genre").agg(
        F.count("artist").alias("artists"), F.count("playlist").alias("playlists")
    )
    inner = F.regexp_replace("genre", r"[ \t\n\r]+", " ")
    used = used.withColumn("same", F.lower(F.trim(inner)))
    best = used.groupBy("same").agg(
        F.min(F.struct((-F.col("artists")).alias("a"), (-F.col("playlists")).alias("p"), "genre"))["genre"].alias("preferred_genre"),
        F.count("*").alias("spellings"),
    )
    return used.join(best.where("spellings > 1"), "same").select("genre", "preferred_genre", "artists", "playlists")


def track_memberships(docs: PlaylistDocuments) -> DataFrame:
    """One row per playlist and track: the days that listed it, whether the latest document does, and when it was added."""
    items = docs.items.where("item.track.id is not null")
    daily = items.groupBy("id", F.col("item.track.id").alias("track_id"), "ds").agg(
        F.min(parse_utc_instant("item.added_at")).alias("added_at")
    )
    spans = daily.groupBy("id", "track_id").agg(
        F.min("ds").alias("first_ds"),
        F.max("ds").alias("last_ds"),
        F.count("*").cast("int").alias("days_listed"),
        F.min("added_at").alias("added_at"),
    )
    latest = docs.keys.groupBy("id").agg(F.max("ds").alias("latest_ds"))
    return spans.join(latest, "id").select(
        F.col("id").alias("playlist_id"),
        "track_id",
        "first_ds",
        "last_ds",
        "days_listed",
        (F.col("last_ds") == F.col("latest_ds")).alias("still_listed"),
        "added_at",
    )


def track_stints(tracks: DataFrame, completeness: DataFrame) -> DataFrame:
    """A track's stays in a playlist: one that was removed and added again has two.

    ``tracks`` has the distinct ``id``, ``ds`` and ``track_id`` of all documents,
    ``completeness`` the ``missing_pages`` of each.  Only a document without
    missing pages proves that a track it does not list was gone; two listings
    with no such document between them belong to one stint.  ``removed_on`` is
    the first day after a stint on which the track's absence is proved.

    Whole documents are counted per playlist, so a listing needs two running
    counts and the next whole day instead of the documents between.
    """
    by_day = Window.partitionBy("id").orderBy("ds")
    whole = F.coalesce(F.col("missing_pages") == 0, F.lit(False))
    upto = F.sum(whole.cast("int")).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    later = F.min(F.when(whole, F.col("ds"))).over(by_day.rowsBetween(1, Window.unboundedFollowing))
    days = completeness.select("id", "ds", upto.alias("upto"), (upto - whole.cast("int")).alias("before"), later.alias("next_whole"))

    listings = Window.partitionBy("id", "track_id").orderBy("ds")
    again = F.coalesce(F.col("before") > F.lag("upto").over(listings), F.lit(True))
    listed = tracks.join(days, ["id", "ds"]).withColumn("again", again.cast("int"))
    stints = listed.withColumn("stint", F.sum("again").over(listings).cast("int")).groupBy("id", "track_id", "stint")
    return stints.agg(
        F.min("ds").alias("first_ds"),
        F.max("ds").alias("last_ds"),
        F.count("*").cast("int").alias("days_listed"),
        F.max_by("next_whole", "ds").alias("removed_on"),
    ).withColumnRenamed("id", "playlist_id")


def popularity_when_added(memberships: DataFrame, facts: DataFrame) -> DataFrame:
    """Per playlist and track, the latest popularity measured up to the day it was added, and the latest of all.

    A later measurement never stands in for a missing earlier one.  A track's
    measurements meet its playlists as one row of at most one value a day, so a
    track in very many playlists is spread over tasks by splitting only them.
    """
    measured = facts.where("track_popularity is not null").groupBy("track_id").agg(
        F.sort_array(F.collect_list(F.struct("date", "track_popularity"))).alias("series")
    )
    earlier = F.filter("series", lambda m: m["date"] <= F.to_date("added_at"))
    then, now = F.try_element_at(earlier, F.lit(-1)), F.try_element_at("series", F.lit(-1))
    return memberships.join(measured, "track_id", "left").select(
        "playlist_id",
        "track_id",
        "added_at",
        then["date"].alias("measured_on"),
        then["track_popularity"].alias("popularity_then"),
        now["track_popularity"].alias("popularity_now"),
        (now["track_popularity"] - then["track_popularity"]).alias("change"),
    )


def dimension_versions(stored: DataFrame, daily: DataFrame, spec: TableSpec, tracked: list[str]) -> DataFrame:
    """Every version of a dimension's rows, told apart by the ``tracked`` columns.

    ``stored`` holds the rows from before the landed days and ``daily`` one row
    per key and ``ds``.  A day that repeats the latest values adds no version.
    """
    (key,) = spec.keys
    rows = stored.select(key, *tracked, F.lit(None).cast("date").alias("valid_from")).unionByName(
        daily.select(key, *tracked, F.col("ds").alias("valid_from"))
    )
    by_day = Window.partitionBy(key).orderBy(F.col("valid_from").asc_nulls_first())
    for c in tracked:
        rows = rows.withColumn(f"_{c}", comparable(c, c))
    changes = [F.when(~F.col(f"_{c}").eqNullSafe(F.lag(f"_{c}").over(by_day)), F.lit(c)) for c in sorted(tracked)]
    compared = rows.select(key, *tracked, "valid_from", F.row_number().over(by_day).alias("_n"), F.array(*changes).alias("_changes"))
    changed = F.when(F.col("_n") == 1, F.array().cast("array<string>")).otherwise(F.array_compact("_changes"))
    versions = compared.withColumn("changed_columns", changed).where("_n = 1 or size(changed_columns) > 0")
    return versions.select(
        F.lit(spec.name).alias("table_name"),
        F.col(key).alias("key_text"),
        F.row_number().over(by_day).alias("version"),
        "valid_from",
        F.lead("valid_from").over(by_day).alias("valid_to"),
        "changed_columns",
        *tracked,
    )
