"""Documents followed by streams: against the batch report at every moment, in any order, and over a restart."""

import random

from pyspark.sql import functions as F

from conftest import data_dir
from setlist.operators import ingest
from setlist.sources.files import read_playlist_pages
from setlist.streaming.documents import complete_documents, match_responses, settle_document

HOUR = 3_600_000_000


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_documents_settle_when_the_batch_report_finds_them_whole(spark, scratch):
    pages = read_playlist_pages(spark, data_dir("odd"))
    valid = pages.where("tracks is not null")
    first = valid.groupBy("id", "ds").agg(F.min("ts").alias("first"))
    end = F.col("first") + F.expr("interval 24 hours")
    moments = valid.select("id", "ds", F.col("ts").alias("at")).join(first, ["id", "ds"]).where(F.col("at") <= end)
    moments = moments.unionByName(first.select("id", "ds", end.alias("at"), "first")).distinct()
    # one copy of the pages for each moment at which a page landed
    known = pages.join(moments, ["id", "ds"]).where("ts <= at").withColumn("id", F.to_json(F.struct("id", "at", "first"))).select(pages.columns)
    report = ingest.page_completeness(known, ingest.playlist_documents(known)).withColumn("k", F.from_json("id", "id string, at timestamp, first timestamp"))
    whole = F.coalesce((F.col("missing_pages") == 0) & (F.col("limit") > 0), F.lit(False))
    best = report.groupBy("k.id", "ds", "k.first").agg(F.min(F.struct(~whole, F.when(whole, F.col("k.at")).otherwise(F.col("k.first") + F.expr("interval 24 hours")), F.when(~whole, -F.unix_micros("k.at")), "landed_pages", "n_items")).alias("b"))
    want = rows(best.select("id", "ds", F.when(F.col("b.col1"), "timed_out").otherwise("complete"), "first", "b.col2", "b.landed_pages", "b.n_items"))
    got = rows(complete_documents(spark, f"{data_dir('odd')}/playlist_pages.parquet", f"{scratch}/whole"))
    assert got == want and {r[2] for r in got} == {"complete", "timed_out"}

    parts = pages.withColumn("part", F.pmod(F.xxhash64("ts", "id"), F.lit(4)))
    for step, part in enumerate((3, 0, 2, 1)):  # pages in another order, with a stop after each delivery
        parts.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(f"{scratch}/pages")
        again = complete_documents(spark, f"{scratch}/pages", f"{scratch}/parts")
    assert step == 3 and rows(again) == want
    assert complete_documents(spark, f"{scratch}/pages", f"{scratch}/parts").count() == len(want)


def test_a_document_settles_by_its_own_times():
    """Made-up landings."""

    def page(hour, offset, total=4, limit=2, n=2, name=None):
        return {"ts": hour * HOUR, "offset": offset, "n": n, "total": total, "limit": limit, "name": name}

    def settled(*landings):
        landings = list(landings)
        random.Random(3).shuffle(landings)
        since, until, [row] = settle_document(landings)
        assert (until is None) == (row["status"] == "complete") and since == row["first_landed_at"]
        return row["status"], row["settled_at"] / HOUR, row["landed_pages"], row["n_items"]

    assert settled(page(1, 2), page(5, 0), page(9, 0, n=1)) == ("complete", 5, 2, 4)
    assert settled(page(1, 0), page(26, 2)) == ("timed_out", 25, 1, 2)
    assert settled(page(1, 0), page(25, 2)) == ("complete", 25, 2, 4)
    assert settled(page(1, 0, total=6), page(2, 2), page(3, 0, total=4)) == ("complete", 3, 2, 4)  # a corrected total
    assert settled(page(1, 0, total=None), page(2, 2)) == ("timed_out", 25, 2, 4)
    assert settled(page(1, 0, limit=0), page(1, 2)) == ("timed_out", 25, 2, 4)
    assert settled(page(1, 0, total=0, n=0)) == ("complete", 1, 1, 0)


def test_responses_match_within_a_day():
    """Made-up arrivals."""
    page, other = {"ts": 30 * HOUR}, {"ts": 40 * HOUR}
    answers = [{"ts": h * HOUR, "batch_no": b} for h, b in ((6, 0), (5, 1), (54, 2), (90, 2), (55, 3))]
    _, until, got = match_responses([other, *answers, page])
    assert until is None and {r["batch_no"]: r["status"] for r in got} == {0: "matched", 1: "response_only", 2: "matched", 3: "response_only"}
    _, until, got = match_responses([page, answers[1]])
    assert until == 54 * HOUR and sorted(r["status"] for r in got) == ["response_only", "unanswered"]
    assert match_responses(answers[:1])[1] == 30 * HOUR
