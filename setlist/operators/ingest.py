"""Turning landed API pages and artist responses into playlist and artist documents.

The API returns a playlist in pages of up to ``limit`` items and its artists in
batches of up to 50.  Landed rows are dirty: pages land twice, late, out of
order, as error bodies or not at all.  The functions here count each page once
(the latest landing of an ``(id, ds, offset)`` wins), give every item its
0-based position in the stitched document and attach the document header.

Scale: nothing here builds a whole document in one row except the two
functions whose output *is* the stitched document (``stitched_documents`` and
``artist_documents``).  Positions come from a two-level running sum over page
sizes, so a playlist with millions of items - the editorial playlist holds a
tenth of all pages - is spread over many tasks instead of one window
partition.  Every per-document figure is an aggregate with a partial
(map-side) stage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from setlist.functions import request_count, utc_wall_clock

PAGE_BLOCK = 102_400  # item offsets per block of the two-level running sum (1,024 pages of 100)
BATCH_BLOCK = 1_024  # batch numbers per block
RANK_BLOCK = 10_000  # item positions per block when ranking first-seen artists
ARTIST_BATCH_SIZE = 50  # ids per artist lookup request
PAGES_PER_PIECE = 500  # pages of up to 100 items that a task sorts at once: some 25 MB
BATCHES_PER_PIECE = 1_500  # artist responses of up to 50 artists, likewise


def running_start(
    df: DataFrame, group: list[str], order: list[str], size: str, block: Column
) -> DataFrame:
    """For each row, the sum of ``size`` over rows of its group that sort before it.

    A plain running sum over ``Window.partitionBy(group)`` puts a whole group in
    one task.  Instead rows are cut into blocks (``block`` must grow with
    ``order``): an in-block running sum is partitioned by ``(group, block)``, and
    the running sum of block totals is a window over one row per block.
    Returns ``group + order + [start]``.
    """
    d = df.select(*group, *order, size).withColumn("_blk", block)
    in_block = Window.partitionBy(*group, "_blk").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    d = d.withColumn("_in", F.coalesce(F.sum(size).over(in_block), F.lit(0)))
    blocks = d.groupBy(*group, "_blk").agg(F.sum(size).alias("_bsum"))
    before = Window.partitionBy(*group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        *group, "_blk", F.coalesce(F.sum("_bsum").over(before), F.lit(0)).alias("_before")
    )
    return d.join(blocks, [*group, "_blk"]).select(
        *group, *order, (F.col("_before") + F.col("_in")).cast("int").alias("start")
    )


def placed_by_day(placed: DataFrame, group: list[str]) -> DataFrame:
    """``placed`` (one row per ``group`` and ``ds``) as one row per ``group``, with a map from ``ds`` to its other columns.

    Rows that lie together by ``group`` find their place in it without moving again.
    """
    rest = [c for c in placed.columns if c not in (*group, "ds")]
    entry = F.struct("ds", F.struct(*rest))
    return placed.groupBy(*group).agg(F.map_from_entries(F.collect_list(entry)).alias("places"))


def dealt_out(df: DataFrame, by: list[str], pieces: int) -> DataFrame:
    """``df`` with equal ``by`` together, in at least ``pieces`` partitions.

    Without a number, adaptive execution merges partitions by their compressed
    size.  Landed items and artists take many times that space once read, so a task
    that sorts such a partition spills it to disk.
    """
    if pieces <= 8:
        return df.repartition(*by)
    return df.repartition(max(pieces, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))), *by)


def latest_landing(
    df: DataFrame, key: list[str], order: list[str] | None = None, together: list[str] | None = None, pieces: int = 1
) -> DataFrame:
    """Keep, per ``key``, the row landed last (greatest ``order``, by default ``ts``); exact repeats collapse to one.

    An aggregate rather than a window: its map-side stage keeps one row per key
    and task, so a page landed thousands of times shuffles as one row per task
    instead of sending every copy to the same reducer.

    That stage sorts its whole input.  Rows that hold items or artists would fill
    the memory of a task there and spill to disk, to save the few that landed
    again.  For them ``together`` names key columns to deal the rows out by first,
    so that they are sorted once, in ``pieces`` that fit in memory.
    """
    rest = [c for c in df.columns if c not in key]
    if together:
        df = dealt_out(df, together, pieces)
    won = df.groupBy(*key).agg(F.max_by(F.struct(*rest), F.struct(*(order or ["ts"]))).alias("_w"))
    return won.select(*key, *[F.col("_w")[c].alias(c) for c in rest]).select(*df.columns)


HEADER_COLUMNS = ["name", "description", "owner_id", "followers_total", "external_url", "total", "limit"]


def counted_pages(pages: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Pages that count: not error bodies, and the latest landing of each ``(id, ds, offset)``.

    Returned three times: with the header columns, with the ``items`` dealt out
    page by page, and with the ``items`` of a document in one place.  A page's days
    lie together, because they list mostly the same tracks: an aggregate by track
    then has one row to move instead of one per day.  All have the
    item count ``n``.  An aggregate moves all columns that it is given, so jobs
    that need only headers or sizes never shuffle an item.  Rows landed at the
    same time are ranked by what all shapes hold.
    """
    valid = pages.where(F.col("tracks").isNotNull()).select(
        "id",
        "ds",
        F.col("tracks.offset").alias("offset"),
        "ts",
        F.coalesce(F.size("tracks.items"), F.lit(0)).alias("n"),
        "name",
        "description",
        F.col("owner.id").alias("owner_id"),
        F.col("followers.total").alias("followers_total"),
        F.col("external_urls.web").alias("external_url"),
        F.col("tracks.total").alias("total"),
        F.col("tracks.limit").alias("limit"),
        F.col("tracks.items").alias("items"),
    )
    key, order = ["id", "ds", "offset"], ["ts", "n", "total", "name"]
    items, pieces = valid.select(*key, *order, "items"), pages.count() // PAGES_PER_PIECE
    return (
        latest_landing(valid.drop("items"), key, order),
        latest_landing(items, key, order, ["id", "offset"], pieces),
        latest_landing(items, key, order, ["id", "ds"], pieces),
    )


def error_bodies(pages: DataFrame) -> DataFrame:
    """Distinct landed rows whose ``tracks`` is null: the API answered with an error."""
    return (
        pages.where(F.col("tracks").isNull())
        .select(
            "id",
            "ds",
            "ts",
            "name",
            "description",
            F.col("owner.id").alias("owner_id"),
            F.col("followers.total").alias("followers_total"),
            F.col("external_urls.web").alias("external_url"),
        )
        .distinct()
    )


@dataclass
class PlaylistDocuments:
    """The stitched playlist documents of landed pages, kept in three shapes.

    ``pages``: counted pages with ``offset`` and ``items``.
    ``gathered``: the same, with all pages of a document in one place.
    ``heads``: the same pages with their header columns and item count instead.
    ``keys``: the ``(id, ds)`` of every document, found without deduplicating pages.
    ``headers``: one row per ``(id, ds)`` with the header, totals and ``last_landed_at``.
    ``items``: one row per item with ``id, ds, position, item`` and the document's
    ``name`` and ``last_landed_at`` - the shape every downstream job uses, so no
    job needs the whole document in one row or moves its items to add a header.
    """

    pages: DataFrame
    gathered: DataFrame
    heads: DataFrame
    keys: DataFrame
    headers: DataFrame
    items: DataFrame


def playlist_documents(pages: DataFrame) -> PlaylistDocuments:
    heads, filled, gathered = counted_pages(pages)
    starts = running_start(
        heads, ["id", "ds"], ["offset"], "n", F.floor(F.col("offset") / F.lit(PAGE_BLOCK))
    )
    headers = (
        heads.groupBy("id", "ds")
        .agg(
            F.min_by(F.struct(*HEADER_COLUMNS), F.col("offset")).alias("h"),
            F.sum("n").cast("int").alias("n_items"),
            F.max("ts").alias("last_landed_at"),
            F.count("*").cast("int").alias("landed_pages"),
        )
        .select("id", "ds", "h.*", "n_items", "last_landed_at", "landed_pages")
        .withColumn("total_number_of_requests", request_count("total", "limit"))
    )
    # what an item needs to know of its document joins the narrow page rows, so items move only once
    placed = starts.join(headers.select("id", "ds", "name", "last_landed_at"), ["id", "ds"])
    dealt = filled.select("id", "ds", "offset", "items").join(placed_by_day(placed, ["id", "offset"]), ["id", "offset"])
    items = dealt.withColumn("place", F.try_element_at("places", "ds")).where("place is not null").select(
        "id",
        "ds",
        "place.*",
        F.posexplode("items").alias("idx", "item"),
    ).select(
        "id",
        "ds",
        (F.col("start") + F.col("idx")).cast("int").alias("position"),
        "item",
        "name",
        "last_landed_at",
    )
    keys = pages.where(F.col("tracks").isNotNull()).select("id", "ds").distinct()
    return PlaylistDocuments(filled, gathered, heads, keys, headers, items)


def document_tracks(pages: DataFrame, latest: bool = False) -> DataFrame:
    """The distinct tracks of every document, or of each playlist's ``latest`` one, as ``id``, ``ds`` and ``track_id``.

    Only track ids are read and moved, and pages of earlier days are left out
    before landings are compared.
    """
    valid = pages.where(F.col("tracks").isNotNull())
    listed = valid.select(
        "id",
        "ds",
        F.col("tracks.offset").alias("offset"),
        "ts",
        F.coalesce(F.size("tracks.items"), F.lit(0)).alias("n"),
        F.col("tracks.total").alias("total"),
        "name",
        F.col("tracks.items.track.id").alias("track_ids"),
    )
    if latest:
        listed = listed.join(valid.groupBy("id").agg(F.max("ds").alias("ds")), ["id", "ds"], "left_semi")
    counted = latest_landing(listed, ["id", "ds", "offset"], ["ts", "n", "total", "name"])
    return counted.select("id", "ds", F.explode("track_ids").alias("track_id")).where("track_id is not null").distinct()


DOCUMENT_COLUMNS = [
    "id",
    "ds",
    "name",
    "description",
    "owner_id",
    "followers_total",
    "total",
    "limit",
    "total_number_of_requests",
    "n_items",
    "items",
    "last_landed_at",
]


def stitched_documents(docs: PlaylistDocuments) -> DataFrame:
    """Each playlist's daily document in one row: header, request count and all items in order.

    This is the one place where a document is gathered into a single row, as
    the document format requires; per page, items are already arrays, so only
    page-sized pieces are collected and then concatenated in offset order.
    """
    item_arrays = docs.gathered.groupBy("id", "ds").agg(
        F.array_sort(
            F.collect_list(F.struct("offset", F.coalesce("items", F.array()).alias("items")))
        ).alias("_pages")
    )
    stitched = item_arrays.select(
        "id", "ds", F.flatten(F.transform("_pages", lambda p: p["items"])).alias("items")
    )
    return docs.headers.join(stitched, ["id", "ds"]).select(*DOCUMENT_COLUMNS)


def item_problem(item: Column) -> Column:
    """Why an item cannot be flattened, or null when it can."""
    artists = item["track"]["album"]["artists"]
    return (
        F.when(item.isNull() | item["track"].isNull() | item["track"]["id"].isNull(), F.lit("null_track"))
        .when(artists.isNull() | (F.size(artists) == 0), F.lit("empty_artists"))
        .when(
            F.exists(artists, lambda a: a.isNull() | a["id"].isNull()),
            F.lit("null_artist"),
        )
    )


def loadable_items(docs: PlaylistDocuments) -> DataFrame:
    """Items that flatten cleanly, with the document's name and landing time."""
    return docs.items.where(item_problem(F.col("item")).isNull())


def playlist_artist_ids(docs: PlaylistDocuments) -> DataFrame:
    """Distinct album artist ids of each document, ranked by first occurrence (1-based, no gaps)."""
    entries = docs.items.where(F.col("item.track").isNotNull()).select(
        "id",
        "ds",
        "position",
        F.posexplode("item.track.album.artists").alias("aidx", "artist"),
    ).where(F.col("artist").isNotNull() & F.col("artist.id").isNotNull())
    first = entries.groupBy("id", "ds", F.col("artist.id").alias("artist_id")).agg(
        F.min(F.struct("position", "aidx")).alias("f")
    ).select("id", "ds", "artist_id", F.col("f.position").alias("fpos"), F.col("f.aidx").alias("faidx"))
    ranks = running_start(
        first.withColumn("one", F.lit(1)),
        ["id", "ds"],
        ["fpos", "faidx"],
        "one",
        F.floor(F.col("fpos") / F.lit(RANK_BLOCK)),
    )
    return first.join(ranks, ["id", "ds", "fpos", "faidx"]).select(
        F.col("id").alias("playlist_id"),
        "ds",
        "artist_id",
        (F.col("start") + 1).cast("int").alias("artist_rank"),
    )


def artist_id_batches(artist_ids: DataFrame, size: int = ARTIST_BATCH_SIZE) -> DataFrame:
    """Cut each document's ranked artist ids into comma-joined request batches of at most ``size``."""
    return (
        artist_ids.withColumn("batch_no", F.floor((F.col("artist_rank") - 1) / F.lit(size)).cast("int"))
        .groupBy("playlist_id", "ds", "batch_no")
        .agg(F.array_sort(F.collect_list(F.struct("artist_rank", "artist_id"))).alias("_ids"))
        .select(
            "playlist_id",
            "ds",
            "batch_no",
            F.array_join(F.transform("_ids", lambda x: x["artist_id"]), ",").alias("ids"),
            F.size("_ids").cast("int").alias("n_ids"),
        )
    )


@dataclass
class ArtistDocuments:
    """Merged artist responses per playlist document.

    ``batches``: counted batches, those of a document in one place.
    ``headers``: one row per playlist document with ``n_artists``,
    ``total_number_of_requests`` and ``last_landed_at`` (0, 0 and null without batches).
    ``entries``: one row per artist list entry with ``playlist_id, ds, position, artist``
    and the document's ``last_landed_at``; null entries are kept.
    """

    batches: DataFrame
    headers: DataFrame
    entries: DataFrame


def artist_documents_of(batches: DataFrame, docs: PlaylistDocuments) -> ArtistDocuments:
    keys = docs.keys.select(F.col("id").alias("playlist_id"), "ds")
    sized = batches.withColumn("n", F.coalesce(F.size("artists"), F.lit(0)))
    # as for pages, sizes and landing times are found without moving an artist
    key, order = ["playlist_id", "ds", "batch_no"], ["ts", "n"]
    answers, pieces = sized.select(*key, *order, "artists"), batches.count() // BATCHES_PER_PIECE
    filled = latest_landing(answers, key, order, ["playlist_id", "batch_no"], pieces)
    gathered = latest_landing(answers, key, order, ["playlist_id", "ds"], pieces)
    counted = latest_landing(sized.select(*key, *order), key, order).join(keys, ["playlist_id", "ds"], "left_semi")
    starts = running_start(
        counted,
        ["playlist_id", "ds"],
        ["batch_no"],
        "n",
        F.floor(F.col("batch_no") / F.lit(BATCH_BLOCK)),
    )
    per_doc = counted.groupBy("playlist_id", "ds").agg(
        F.sum("n").cast("int").alias("n_artists"),
        F.count("*").cast("int").alias("total_number_of_requests"),
        F.max("ts").alias("last_landed_at"),
    )
    headers = keys.join(per_doc, ["playlist_id", "ds"], "left").select(
        "playlist_id",
        "ds",
        F.coalesce("n_artists", F.lit(0)).alias("n_artists"),
        F.coalesce("total_number_of_requests", F.lit(0)).alias("total_number_of_requests"),
        "last_landed_at",
    )
    placed = starts.join(per_doc.select("playlist_id", "ds", "last_landed_at"), ["playlist_id", "ds"])
    dealt = filled.select(*key, "artists").join(placed_by_day(placed, ["playlist_id", "batch_no"]), ["playlist_id", "batch_no"])
    entries = dealt.withColumn("place", F.try_element_at("places", "ds")).where("place is not null").select(
        "playlist_id", "ds", "place.*", F.posexplode("artists").alias("idx", "artist")
    ).select(
        "playlist_id",
        "ds",
        (F.col("start") + F.col("idx")).cast("int").alias("position"),
        "artist",
        "last_landed_at",
    )
    return ArtistDocuments(gathered.join(keys, ["playlist_id", "ds"], "left_semi"), headers, entries)


def artist_documents(adocs: ArtistDocuments) -> DataFrame:
    """Each playlist document's merged artist list in one row, as the artist document format requires."""
    lists = adocs.batches.groupBy("playlist_id", "ds").agg(
        F.array_sort(
            F.collect_list(F.struct("batch_no", F.coalesce("artists", F.array()).alias("artists")))
        ).alias("_b")
    ).select("playlist_id", "ds", F.flatten(F.transform("_b", lambda b: b["artists"])).alias("artists"))
    return adocs.headers.join(lists, ["playlist_id", "ds"], "left").select(
        "playlist_id",
        "ds",
        "n_artists",
        "total_number_of_requests",
        F.coalesce("artists", F.array().cast(lists.schema["artists"].dataType)).alias("artists"),
        "last_landed_at",
    )


def quarantine(pages: DataFrame, docs: PlaylistDocuments, adocs: ArtistDocuments) -> DataFrame:
    """Landed records the flattening jobs cannot load, one row per problem.

    ``error_body`` for each distinct error row; ``null_track``, ``empty_artists``
    or ``null_artist`` for document items; ``null_artist_entry`` for artist list
    entries that are null or lack an id.
    """
    errors = error_bodies(pages).select(
        F.lit("pages").alias("source"),
        F.col("id").alias("playlist_id"),
        "ds",
        "ts",
        F.lit(None).cast("int").alias("position"),
        F.lit("error_body").alias("reason"),
        F.lit(None).cast("string").alias("track_id"),
    )
    bad_items = (
        docs.items.withColumn("reason", item_problem(F.col("item")))
        .where(F.col("reason").isNotNull())
        .select(
            F.lit("pages").alias("source"),
            F.col("id").alias("playlist_id"),
            "ds",
            F.col("last_landed_at").alias("ts"),
            "position",
            "reason",
            F.col("item.track.id").alias("track_id"),
        )
    )
    bad_entries = (
        adocs.entries.where(F.col("artist").isNull() | F.col("artist.id").isNull())
        .select(
            F.lit("artists").alias("source"),
            "playlist_id",
            "ds",
            F.col("last_landed_at").alias("ts"),
            "position",
            F.lit("null_artist_entry").alias("reason"),
            F.lit(None).cast("string").alias("track_id"),
        )
    )
    return errors.unionByName(bad_items).unionByName(bad_entries)


def repeat_requests(pages: DataFrame, docs: PlaylistDocuments, adocs: ArtistDocuments) -> DataFrame:
    """The requests to send again for pages that never landed and artists that were never answered.

    Pages are counted as in :func:`page_completeness`; a playlist and day that
    landed only error bodies starts again at its first page.  Artists without an
    entry of their own are asked for in requests of ARTIST_BATCH_SIZE.
    """
    expected = F.when(F.col("total").isNotNull() & F.col("limit").isNotNull(), F.greatest(F.lit(1), F.coalesce(request_count("total", "limit"), F.lit(1))))
    promised = docs.headers.select("id", "ds", "limit", expected.cast("int").alias("n")).where("n is not null")
    wanted = promised.select("id", "ds", "limit", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("request_no"))
    landed = docs.heads.select("id", "ds", F.col("offset").cast("long").alias("offset")).distinct()
    missing = (
        wanted.withColumn("offset", F.col("request_no").cast("long") * F.col("limit"))
        .join(landed.withColumn("landed", F.lit(True)), ["id", "ds", "offset"], "left")
        .where("landed is null or limit <= 0")
    )
    failed = pages.select("id", "ds").distinct().join(docs.keys, ["id", "ds"], "left_anti")
    again = missing.select("id", "ds", "request_no", "offset").unionByName(
        failed.select("id", "ds", F.lit(0).alias("request_no"), F.lit(0).cast("long").alias("offset"))
    )
    answered = adocs.entries.where("artist.id is not null").select("playlist_id", "ds", F.col("artist.id").alias("artist_id"))
    asked = playlist_artist_ids(docs).join(answered, ["playlist_id", "ds", "artist_id"], "left_anti")
    # ranks without the gaps that answered artists leave
    ranks = running_start(
        asked.withColumn("one", F.lit(1)), ["playlist_id", "ds"], ["artist_rank"], "one", F.floor(F.col("artist_rank") / F.lit(RANK_BLOCK))
    )
    open_ids = asked.join(ranks, ["playlist_id", "ds", "artist_rank"]).withColumn("artist_rank", (F.col("start") + 1).cast("int"))
    return again.select(
        F.lit("page").alias("kind"), F.col("id").alias("playlist_id"), "ds", "request_no", F.col("offset").cast("int"), F.lit(None).cast("string").alias("ids")
    ).unionByName(
        artist_id_batches(open_ids).select(
            F.lit("artists").alias("kind"), "playlist_id", "ds", F.col("batch_no").alias("request_no"), F.lit(None).cast("int").alias("offset"), "ids"
        )
    )


def page_completeness(pages: DataFrame, docs: PlaylistDocuments) -> DataFrame:
    """Per document: pages and items landed against what the header's total and limit promise."""
    expected = F.when(
        F.col("total").isNull() | F.col("limit").isNull(), F.lit(None)
    ).otherwise(F.greatest(F.lit(1), F.coalesce(request_count("total", "limit"), F.lit(1))))
    on_grid = (
        docs.heads.drop("limit", "total").join(docs.headers.select("id", "ds", "limit", "total"), ["id", "ds"])
        .withColumn("expected_pages", expected.cast("int"))
        .where(
            (F.col("limit") > 0)
            & (F.col("offset") >= 0)
            & (F.col("offset") % F.col("limit") == 0)
            & (F.col("offset") < F.col("expected_pages") * F.col("limit"))
        )
        .groupBy("id", "ds")
        .agg(F.count("*").alias("on_grid"))
    )
    errors = error_bodies(pages).groupBy("id", "ds").agg(F.count("*").cast("int").alias("error_bodies"))
    out = (
        docs.headers.join(on_grid, ["id", "ds"], "left")
        .join(errors, ["id", "ds"], "left")
        .withColumn("expected_pages", expected.cast("int"))
        .withColumn(
            "missing_pages",
            (F.col("expected_pages") - F.coalesce("on_grid", F.lit(0))).cast("int"),
        )
    )
    return out.select(
        "id",
        "ds",
        "total",
        "limit",
        "expected_pages",
        "landed_pages",
        "missing_pages",
        "n_items",
        F.coalesce("error_bodies", F.lit(0)).alias("error_bodies"),
        F.coalesce(
            (F.col("missing_pages") == 0) & (F.col("n_items") == F.col("total")), F.lit(False)
        ).alias("complete"),
    )


def late_landings(pages: DataFrame, batches: DataFrame) -> DataFrame:
    """Per source and landed day: rows, rows landed after their day, the worst delay and repeats.

    Repeats are counted on a SHA-256 digest of the whole row, so the shuffle
    carries 32 bytes per row instead of the page itself.
    """

    def one(df: DataFrame, source: str) -> DataFrame:
        day = F.to_date(utc_wall_clock(df, "ts"))
        delay = F.datediff(day, F.col("ds"))
        digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}), 256)
        per_row = df.select("ds", delay.alias("delay"), digest.alias("d"))
        copies = per_row.groupBy("ds", "d").agg(F.count("*").alias("c"), F.max("delay").alias("delay"),
                                                 F.count_if(F.col("delay") > 0).alias("late"))
        return copies.groupBy("ds").agg(
            F.sum("c").cast("long").alias("rows"),
            F.sum("late").cast("long").alias("late_rows"),
            F.greatest(F.lit(0), F.coalesce(F.max("delay"), F.lit(0))).cast("int").alias("max_delay_days"),
            F.sum(F.col("c") - 1).cast("long").alias("repeated_rows"),
        ).select(F.lit(source).alias("source"), "ds", "rows", "late_rows", "max_delay_days", "repeated_rows")

    return one(pages, "pages").unionByName(one(batches, "artists"))
