"""Playlist documents followed while their parts arrive, in any order.

Both jobs keep a small state per playlist and day, in Structured Streaming's
state store, and a timer that hands on what is still incomplete when its time
is up.  A row that arrives later still corrects the result; only after
``KEPT_DAYS`` without a new row is a state dropped.

Each micro-batch appends what it changed, as a folder of its own.  The result
takes the last change of every playlist and day, so a batch that is run again
after a stop neither loses nor repeats anything.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.query import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from setlist.sources.files import list_children, new_run_dir, path_exists, table_path
from setlist.streaming.ingest import read_batch_stream, read_page_stream

PATIENCE = 24 * 3_600 * 1_000_000  # microseconds that a document or response waits for its other parts
KEPT_DAYS = 30

Decide = Callable[[list[dict]], tuple[int, int | None, list[dict]]]


def _follow(events: DataFrame, decide: Decide, result: str, out_root: str) -> DataFrame:
    """Follow ``events`` (``id``, ``ds`` and a JSON ``event``) to the end of what has landed; return the rows decided on.

    ``decide`` takes all different events of a playlist and day, and returns the
    time of the first, the time when it gives up on missing parts (None if it has
    all) and the rows of ``result``.  Times are microseconds since 1970.
    """
    spark, path = events.sparkSession, f"{out_root}/changes"
    made = f"id string, ds date, since long, waits boolean, {result}"
    columns = [c.strip().split(" ")[0] for c in made.split(",")]

    def step(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known, waits = state.get if state.exists else ("", False)
        if state.hasTimedOut and not waits:
            state.remove()
            return
        seen = dict.fromkeys(known.split("\n") if known else ())
        for part in parts:
            seen |= dict.fromkeys(part["event"])
        since, until, rows = decide([json.loads(e) for e in seen])
        waits = until is not None and not state.hasTimedOut
        left = (until - time.time_ns() // 1000) // 1000 if waits else KEPT_DAYS * 86_400_000
        state.update(("\n".join(seen), waits))
        state.setTimeoutDuration(max(1, left))
        yield pd.DataFrame([{"id": key[0], "ds": key[1], "since": since, "waits": waits, **r} for r in rows], columns=columns)

    def append(changes: DataFrame, batch_id: int) -> None:
        changes.write.parquet(f"{path}/batch={batch_id}/attempt={uuid.uuid4().hex}")

    followed = events.groupBy("id", "ds").applyInPandasWithState(
        step, made, "events string, waits boolean", "update", GroupStateTimeout.ProcessingTimeTimeout
    )
    query = followed.writeStream.outputMode("update").foreachBatch(append).option("checkpointLocation", f"{out_root}/checkpoint").start()
    try:
        while query.isActive and not _drained(query):
            time.sleep(0.1)
        if query.exception():
            raise query.exception()
    finally:
        query.stop()
    if not path_exists(spark, path) or not list_children(spark, path):
        return spark.createDataFrame([], made)
    changes = spark.read.schema(f"{made}, batch long, attempt string").parquet(path)
    # A state that was dropped and began anew knows less than the one before it, which began earlier.
    last = changes.groupBy("id", "ds").agg(F.max(F.struct((-F.col("since")).alias("s"), "batch", "attempt")).alias("last"))
    return changes.join(last, ["id", "ds"]).where("struct(-since, batch, attempt) = last").drop("batch", "attempt", "last")


def _drained(query: StreamingQuery) -> bool:
    """Whether the last micro-batch found no new file; a query with timers runs such batches for ever.

    The first one after a start does not count: it may repeat one that was stopped.
    """
    ended = query.recentProgress
    if not ended:
        return query.status["message"].startswith("Waiting")
    return len(ended) > 1 and all(s["startOffset"] == s["endOffset"] for s in ended[-1]["sources"])


def _rank(landing: dict) -> tuple:
    """Order of the landings of one page: the last counts; equal ones by what they hold, nulls first."""
    return tuple((landing.get(c) is not None, landing.get(c)) for c in ("ts", "n", "total", "name"))


def settle_document(landings: Iterable[dict]) -> tuple[int, int | None, list[dict]]:
    """When the pages of a document were all there, and what it held then or at the end of its time."""
    landings = sorted(landings, key=_rank)
    first = landings[0]["ts"]
    counted: dict[int | None, dict] = {}
    promise, there, status, settled = None, 0, "timed_out", first + PATIENCE

    def on_grid(offset: int | None) -> bool:
        total, limit = promise
        return offset is not None and limit > 0 and offset >= 0 and offset % limit == 0 and offset < max(1, -(-total // limit)) * limit

    for ts, together in groupby(landings, key=lambda x: x["ts"]):
        if ts > first + PATIENCE:
            break
        new = []
        for landing in together:
            offset = landing.get("offset")
            if offset not in counted:
                new.append(offset)
            counted[offset] = landing
        head = counted[min((o for o in counted if o is not None), default=None)]
        now = (head.get("total"), head.get("limit"))
        if None in now or not now[1]:
            promise = None
            continue
        if now != promise:
            promise, there, new = now, 0, list(counted)
        there += sum(map(on_grid, new))
        if there == max(1, -(-promise[0] // promise[1])):
            status, settled = "complete", ts
            break
    row = {
        "status": status,
        "first_landed_at": first,
        "settled_at": settled,
        "landed_pages": len(counted),
        "n_items": sum(p["n"] for p in counted.values()),
    }
    return first, settled if status == "timed_out" else None, [row]


def complete_documents(spark: SparkSession, pages_path: str, out_root: str) -> DataFrame:
    """Each playlist document that has landed, as soon as it is complete or its time is up.

    A document is complete when no page that its header promises is missing.
    After a day without that it is handed on as it is, with status
    ``timed_out``; pages that land later change nothing.  ``out_root`` keeps the
    progress, so a later call goes on with the pages that are new.
    """
    landing = F.struct(
        F.unix_micros("ts").alias("ts"),
        F.col("tracks.offset").alias("offset"),
        F.coalesce(F.size("tracks.items"), F.lit(0)).alias("n"),
        F.col("tracks.total").alias("total"),
        F.col("tracks.limit").alias("limit"),
        "name",
    )
    pages = read_page_stream(spark, pages_path, files_per_trigger=None).where(F.col("tracks").isNotNull()).select("id", "ds", F.to_json(landing).alias("event"))
    rows = "status string, first_landed_at long, settled_at long, landed_pages int, n_items int"
    return _follow(pages, settle_document, rows, out_root).select(
        "id",
        "ds",
        "status",
        F.timestamp_micros("first_landed_at").alias("first_landed_at"),
        F.timestamp_micros("settled_at").alias("settled_at"),
        "landed_pages",
        "n_items",
    )


def match_responses(events: Iterable[dict]) -> tuple[int, int | None, list[dict]]:
    """Pair the artist responses of a playlist and day with its document, or report either alone."""
    page_at, answered = None, {}
    for e in events:
        if "batch_no" in e:
            answered[e["batch_no"]] = min(e["ts"], answered.get(e["batch_no"], e["ts"]))
        else:
            page_at = min(e["ts"], page_at or e["ts"])
    rows = []
    for batch_no, at in answered.items():
        matched = page_at is not None and abs(at - page_at) <= PATIENCE
        rows.append({"batch_no": batch_no, "status": "matched" if matched else "response_only", "page_at": page_at if matched else None, "answered_at": at})
    alone = page_at is not None and not any(r["status"] == "matched" for r in rows)
    if alone:
        rows.append({"batch_no": None, "status": "unanswered", "page_at": page_at, "answered_at": None})
    times = [*answered.values(), *([page_at] if page_at is not None else [])]
    return min(times), max(times) + PATIENCE if alone or page_at is None else None, rows


def matched_artist_responses(spark: SparkSession, pages_path: str, batches_path: str, out_root: str) -> DataFrame:
    """Playlist documents with their artist responses as both arrive: an outer join of two streams within a day.

    A document needs artists if its first page lists an album artist.  Both
    sides count from their first landing; a response matches if that is at most
    a day from the document's, either way.  ``out_root`` keeps the progress.
    """
    ts = F.unix_micros("ts").alias("ts")
    listed = F.exists("tracks.items", lambda i: F.coalesce(F.exists(i["track"]["album"]["artists"], lambda a: a["id"].isNotNull()), F.lit(False)))
    pages = read_page_stream(spark, pages_path, files_per_trigger=None).where((F.col("tracks.offset") == 0) & listed).select("id", "ds", F.to_json(F.struct(ts)).alias("event"))
    responses = read_batch_stream(spark, batches_path, files_per_trigger=None).select(F.col("playlist_id").alias("id"), "ds", F.to_json(F.struct("batch_no", ts)).alias("event"))
    rows = "batch_no int, status string, page_at long, answered_at long"
    return _follow(pages.unionByName(responses), match_responses, rows, out_root).select(
        F.col("id").alias("playlist_id"),
        "ds",
        "batch_no",
        "status",
        F.timestamp_micros("page_at").alias("page_at"),
        F.timestamp_micros("answered_at").alias("answered_at"),
    )


def stream_complete_documents(spark: SparkSession, root: str) -> DataFrame:
    """The landed playlist documents, handed on by a stream once complete or after a day."""
    return complete_documents(spark, table_path(root, "playlist_pages"), new_run_dir(spark, "documents"))


def stream_match_artist_responses(spark: SparkSession, root: str) -> DataFrame:
    """Landed documents and artist responses, paired by a stream."""
    paths = [table_path(root, t) for t in ("playlist_pages", "artist_batches")]
    return matched_artist_responses(spark, *paths, new_run_dir(spark, "responses"))
