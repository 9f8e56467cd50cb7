"""Jaccard join of word n-gram sets, exact, over prefix trees.

1. A set linked with another misses few of its shingles there, so most shingles
   of any fixed part of it must occur in another set too.  One part of all
   shingles shows which sets can have a link at all.
2. The shingles of those are put in one order, rarest first.  Linked sets share
   one of their first shingles, and sets that share such are an area.
3. In an area, the sets are stored in a tree, commonest shingle first, so that
   similar sets share a path.  One walk compares all sets: it carries what each
   has in common with the path so far, and leaves a subtree to those sets that
   can still reach the limit with the shingles that remain below.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setlist.llm.batches import from_texts
from setlist.llm.hashing import mix
from setlist.llm.near_duplicates import shingle_set
from setlist.llm.neighbourhoods import areas, spanning_links
from setlist.operators.components import component_labels
from setlist.sources.files import new_run_dir

PART = np.uint64(5 << 60)  # step 1 looks at shingles below this: 5 of 16


def _gathered(starts: np.ndarray, tokens: np.ndarray, holders: np.ndarray) -> np.ndarray:
    """The holders of all ``tokens``, one list after another."""
    first, size = starts[tokens], starts[tokens + 1] - starts[tokens]
    shift = np.repeat(first - np.concatenate([[0], np.cumsum(size)[:-1]]), size)
    return holders[np.arange(len(shift)) + shift]


def tree_groups(sets: list[np.ndarray], sizes: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the smallest index that it reaches over pairs at or above ``percent``.

    All sets are in one common order, rarest shingle first.  ``sizes`` may be
    larger than the sets by shingles that no two of them share.
    """
    n = len(sets)
    _, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum([len(s) for s in sets])
    paths = [tokens[end - len(s) : end][::-1] for s, end in zip(sets, ends.tolist(), strict=True)]
    order = sorted(range(n), key=lambda i: paths[i].astype(">u4").tobytes())
    paths, sizes = [paths[i] for i in order], np.asarray(sizes, np.int64)[order]
    lengths = np.array([len(p) for p in paths])
    shared = np.zeros(n, np.int64)  # tokens that a path has in common with the one before
    for i in range(1, n):
        low = min(lengths[i - 1], lengths[i])
        other = paths[i - 1][:low] != paths[i][:low]
        shared[i] = other.argmax() if other.any() else low

    owner = np.repeat(np.arange(n), lengths)
    flat = np.concatenate(paths)
    by_token = np.argsort(flat, kind="stable")
    holders, starts = owner[by_token], np.concatenate([[0], np.cumsum(np.bincount(flat))])

    group = np.arange(n)
    walk = [(0, n, 0, np.arange(n), np.zeros(n, np.int64))]  # paths from, to, their common depth, sets that may be linked, overlaps
    while walk:
        low, high, depth, near, overlap = walk.pop()
        below = group[low:high]
        open_pairs = near > low
        if (below == below[0]).all():
            open_pairs &= group[near] != below[0]
        near, overlap = near[open_pairs], overlap[open_pairs]
        if not len(near):
            continue
        deeper = int(shared[low + 1 : high].min()) if high - low > 1 else int(lengths[low])
        if deeper > depth:
            overlap = overlap + np.bincount(_gathered(starts, paths[low][depth:deeper], holders), minlength=n)[near]
        left = int(lengths[low:high].max()) - deeper
        fits = (100 + percent) * (overlap + left) >= percent * (sizes[near] + int(sizes[low:high].min()))
        near, overlap = near[fits], overlap[fits]
        if not len(near):
            continue
        if high - low == 1:
            met = np.unique(group[np.append(near, low)])
            group[np.isin(group, met)] = met[0]
            continue
        cuts = [low, *(np.flatnonzero(shared[low + 1 : high] == deeper) + low + 1).tolist(), high]
        walk += [(a, b, deeper, near, overlap) for a, b in zip(cuts[:-1], cuts[1:])][::-1]

    first = np.full(n, n)
    np.minimum.at(first, group, order)
    out = np.empty(n, np.int64)
    out[order] = first[group]
    return out


def _shingles(docs: DataFrame, words: int, below: np.uint64 | None = None) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles``, a 128-bit key of the set (``node`` and ``more``) and its ``shingles``, all or those ``below``."""

    def row(text: bytes | None) -> tuple:
        found = shingle_set(text, words)
        keys = np.array([found.sum(dtype=np.uint64), mix(found).sum(dtype=np.uint64)]).view(np.int64)
        chosen = found if below is None else found[: np.searchsorted(found, below)]
        return len(found), *keys.tolist(), chosen.view(np.int64)

    return from_texts(docs, row, "n_shingles long, node long, more long, shingles array<long>")


def _ordered(sets: DataFrame) -> DataFrame:
    """``node``, ``n_shingles`` and the ``shingles`` that another row has too, rarest first."""
    each = sets.select("node", "n_shingles", F.explode("shingles").alias("shingle"))
    held = each.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    shared = F.sort_array(F.collect_set(F.struct("n", "shingle")))
    together = each.join(held, "shingle").groupBy("node", "n_shingles").agg(shared.alias("s"))
    return together.select("node", "n_shingles", F.col("s.shingle").alias("shingles"))


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents whose sets of word shingles overlap by ``percent`` of their union, directly or over others.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    a row per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest ``doc_id`` of its group.  A-Z are lower-cased and words split at
    ASCII white space.  A text of fewer than ``words`` words is one shingle.  A
    null, empty or blank text has none and is a group of its own.  Rows that
    repeat a ``doc_id`` count as one document that holds each of their texts; a
    row without ``doc_id`` has no group.  No link is missed; shingles are
    compared by 64-bit hashes.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    parts = _shingles(docs, words, PART)
    made = parts.drop("shingles").checkpoint()
    filled = made.where("n_shingles > 0 and doc_id is not null")
    nodes = filled.groupBy("node", "more", "n_shingles").agg(F.min("doc_id").alias("first_id")).checkpoint()

    holders = parts.select("node", F.explode("shingles").alias("shingle")).groupBy("shingle")
    alone = holders.agg(F.min("node").alias("node"), F.max("node").alias("last")).where("node = last")
    alone = alone.groupBy("node").agg(F.count("*").alias("alone"))
    spare = F.expr(f"n_shingles * {100 - percent} div 100")  # shingles that a linked set may lack
    near = nodes.join(alone, "node", "left").where(F.coalesce("alone", F.lit(0)) <= spare).select(F.col("first_id").alias("doc_id"))
    near.write.parquet(path := f"{new_run_dir(docs.sparkSession, 'near')}/documents")  # a table, so that its size is known
    texts = docs.join(docs.sparkSession.read.parquet(path), "doc_id", "left_semi")

    ordered = _ordered(_shingles(texts, words)).checkpoint()
    first = spare + 1 - (F.col("n_shingles") - F.size("shingles"))
    keys = ordered.where(first > 0).select("node", F.explode(F.slice("shingles", F.lit(1), first.cast("int"))).alias("key"))
    links = spanning_links(ordered.join(areas(keys), "node"), percent, tree_groups)
    for end in ("src", "dst"):
        links = links.join(nodes.select(F.col("node").alias(end), F.col("first_id").alias(f"{end}_id")), end)

    copies = filled.join(nodes, ["node", "more", "n_shingles"]).where("doc_id > first_id")
    links = links.select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst")).unionByName(
        copies.select(F.col("doc_id").alias("src"), F.col("first_id").alias("dst"))
    )
    labels = component_labels(links).withColumnRenamed("v", "doc_id")
    return made.join(labels, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("label", "doc_id").alias("component_id"))


def document_ngram_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of ``documents`` that share 80 % of their five-word shingles."""
    return similar_documents(spark.read.parquet(f"{root}/documents.parquet"))
