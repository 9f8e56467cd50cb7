"""Near-duplicate documents: MinHash with tensored bands, every link confirmed on full shingle sets.

1. Each document becomes the set of its word shingles and ``2 * BANDS * ROWS``
   minhashes.  Documents with equal sets are one node from here on.
2. A document goes on only if enough of its minhashes occur in another
   document too; this drops texts that merely share a passage.
3. The minhashes form two small collections of band keys.  A table key is a
   pair of one key from each, so ``BANDS`` squared tables cost only
   ``2 * BANDS`` bands of minhashes.
4. Documents that share table keys, directly or over others, are an area.  Its
   members are compared on their full sets, in a large area first with a few
   leaders; the result is a spanning set of links, not all pairs.
5. Connected components of the links are the groups.
"""

from __future__ import annotations

from math import comb

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setlist.llm.batches import from_texts
from setlist.llm.hashing import distinct, mix, run_hashes, word_hashes
from setlist.llm.neighbourhoods import areas, spanning_links
from setlist.operators.components import component_labels

BANDS, ROWS = 8, 2  # bands in each of the two collections, minhashes in a band
MINHASHES = 2 * BANDS * ROWS
MISS = 1e-4  # chance that step 2 drops a document whose best match is exactly at the limit
COMMON = 16  # shingles held by more documents of a block pair than this are counted as a matrix product

_SEEDS = np.random.default_rng(7).integers(0, 2**63, (2, MINHASHES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words, after lower-casing A-Z."""
    return distinct(run_hashes(word_hashes((text or b"").lower()), words))


def _minhashes(shingles: np.ndarray) -> np.ndarray:
    low = np.full(MINHASHES, 2**64 - 1, np.uint64)
    for start in range(0, len(shingles), 8192):
        part = shingles[start : start + 8192]
        low = np.minimum(low, (part[None] * _SEEDS[0][:, None] + _SEEDS[1][:, None]).min(axis=1))
    return low


def _with_long_ids(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), "text")


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """Per document: its number of shingles, a 128-bit key of the set and its minhashes."""

    def sketch(text: bytes | None) -> tuple:
        found = shingle_set(text, words)
        keys = np.array([found.sum(dtype=np.uint64), mix(found).sum(dtype=np.uint64)]).view(np.int64)
        return len(found), *keys.tolist(), _minhashes(found).view(np.int64)

    return from_texts(_with_long_ids(docs), sketch, "n_shingles long, set_low long, set_high long, minhashes array<long>")


def shared_minhashes_needed(percent: int) -> int:
    """The largest number that a document with a match at the limit misses with a chance of at most MISS."""
    p, below, k = percent / 100, 0.0, 0
    while below + (here := comb(MINHASHES, k) * p**k * (1 - p) ** (MINHASHES - k)) <= MISS:
        below, k = below + here, k + 1
    return k


def _with_company(nodes: DataFrame, percent: int) -> DataFrame:
    """Nodes of which enough minhashes are found in another node as well."""
    each = nodes.select("node", F.explode("minhashes").alias("minhash"))
    repeated = each.groupBy("minhash").agg(F.count("*").alias("n")).where("n > 1").select("minhash")
    enough = (
        each.join(repeated, "minhash", "left_semi")
        .groupBy("node")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= shared_minhashes_needed(percent))
    )
    return nodes.join(enough.select("node"), "node", "left_semi")


def _table_keys(nodes: DataFrame) -> DataFrame:
    """``node``, ``key`` for each table: pairs of one band from each collection."""
    half = BANDS * ROWS
    bands = [[F.xxhash64(*(F.col("minhashes")[s + i * ROWS + r] for r in range(ROWS))) for i in range(BANDS)] for s in (0, half)]
    tables = F.array(*(F.xxhash64(a, b) for a in bands[0] for b in bands[1]))
    return nodes.select("node", F.explode(tables).alias("key")).checkpoint()


def matrix_groups(sets: list[np.ndarray], sizes: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the smallest index that it reaches over pairs at or above ``percent``."""
    n = len(sets)
    owner, value = np.repeat(np.arange(n), sizes), np.concatenate(sets)
    order = np.argsort(value, kind="stable")
    owner, value = owner[order], value[order]
    first = np.flatnonzero(np.diff(value, prepend=value[:1] ^ np.uint64(1)))
    held = np.diff(first, append=len(value))
    shared = np.zeros((n, n), np.float32)
    rare = np.repeat((held > 1) & (held <= COMMON), held)
    o, v = owner[rare], value[rare]
    for step in range(1, COMMON):
        same = np.flatnonzero(v[step:] == v[:-step])
        if not len(same):
            break
        np.add.at(shared, (o[same], o[same + step]), 1)
    shared += shared.T
    common = np.flatnonzero(held > COMMON)
    for start in range(0, len(common), 2048):
        part = common[start : start + 2048]
        has = np.zeros((n, len(part)), np.float32)
        for column, at in enumerate(part):
            has[owner[first[at] : first[at] + held[at]], column] = 1
        shared += has @ has.T
    near = 100 * shared >= percent * (sizes[:, None] + sizes[None] - shared)
    np.fill_diagonal(near, True)
    label = np.arange(n)
    while True:
        low = np.where(near, label[None], n).min(axis=1)
        low = low[low]
        if (low == label).all():
            return label
        label = low


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents whose shingle sets overlap by ``percent`` of their union, directly or over others.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest ``doc_id`` of its group) and ``kept`` (true for that document).  A
    text of fewer than ``words`` words is one shingle.  A null, empty or blank
    text has none and is a group of its own.  Rows that repeat a ``doc_id``
    count as one document that holds each of their texts.  A row without
    ``doc_id`` has no component and is kept.

    A pair at exactly 80 % is found with a chance above 0.998, a pair at 90 %
    with one above 0.99999; every link is confirmed on the full sets.
    """
    made = sketches(docs, words).checkpoint()
    filled = made.where("n_shingles > 0 and doc_id is not null")
    same = ["set_low", "set_high"]
    nodes = filled.groupBy(*same).agg(
        F.min(F.struct("doc_id", "n_shingles", "minhashes")).alias("d")
    ).select(*same, F.col("d.doc_id").alias("node"), "d.n_shingles", "d.minhashes")
    near = _with_company(nodes, percent).checkpoint()
    places = areas(_table_keys(near)).checkpoint()
    texts = _with_long_ids(docs).join(places.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")

    def whole(text: bytes | None) -> tuple[int, np.ndarray]:
        found = shingle_set(text, words)
        return len(found), found.view(np.int64)

    sets = from_texts(texts, whole, "n_shingles long, shingles array<long>").withColumnRenamed("doc_id", "node")
    links = spanning_links(places.join(sets.where("n_shingles > 0"), "node"), percent, matrix_groups)
    alike = filled.join(nodes.select(*same, "node"), same).where("doc_id > node")
    links = links.unionByName(alike.select(F.col("doc_id").alias("src"), F.col("node").alias("dst")))
    labels = component_labels(links)
    return made.join(labels.withColumnRenamed("v", "doc_id"), "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("label", "doc_id").alias("component_id"),
        F.coalesce(F.col("label") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each near-duplicate group; rows without ``doc_id`` stay."""
    groups = near_duplicate_groups(docs, words, percent)
    gone = groups.where(~F.col("kept")).select("doc_id")
    left = docs.join(gone, "doc_id", "left_anti")
    repeated = groups.where("kept and doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1")
    once = left.join(repeated.select("doc_id"), "doc_id", "left_anti")
    many = left.join(repeated.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return once.unionByName(many).select(docs.columns)


def document_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of ``documents`` on four-word shingles."""
    return near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"), words=4)
