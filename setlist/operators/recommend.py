"""Pairs of sets that share members: recommendations from those most alike, and artists stored twice."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOLDERS = 1_000  # sets that one task pairs with all other holders of a member
LIKES = 300_000  # pairs of like sets, and
MEMBERS = 1_000_000  # members of sets, that one task multiplies


def holder_pairs(members: DataFrame, holders: int = HOLDERS) -> DataFrame:
    """All pairs ``a < b`` of sets for each member that both hold; further columns of ``members`` come as ``a_*`` and ``b_*``.

    The holders of a very common member are dealt into parts of about
    ``holders``; each part is paired with all holders in a task of its own.
    Filters on the pairs run inside that join, so no rejected pair is stored.
    """
    more = [c for c in members.columns if c not in ("set_id", "member")]
    parts = members.groupBy("member").agg(F.ceil(F.count("*") / holders).cast("int").alias("parts"), F.count("*").alias("n"))
    held = members.join(parts.where("n > 1"), "member")
    part = F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int")
    left = held.select(F.col("set_id").alias("a"), "member", part.alias("part"), *(F.col(c).alias(f"a_{c}") for c in more))
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    right = held.select(F.col("set_id").alias("b"), "member", every, *(F.col(c).alias(f"b_{c}") for c in more))
    return left.join(right, ["member", "part"]).where("a < b")


def overlaps(members: DataFrame, holders: int = HOLDERS) -> DataFrame:
    """``a``, ``b``, ``shared``: the members that two sets share, for all pairs ``a < b`` that share any."""
    return holder_pairs(members, holders).groupBy("a", "b").agg(F.count("*").alias("shared"))


def duplicate_artists(artists: DataFrame, bridge: DataFrame, holders: int = HOLDERS) -> DataFrame:
    """Pairs of artists with almost the same name and a track title in common: probably one artist under two ids.

    Names may differ by a fifth of the longer one's length, counted in code
    points inserted, deleted or replaced.  Case and white space do not matter.
    Titles bring pairs together; the distance is only computed as far as it may
    go, and only for names of fitting lengths.
    """

    def plain(name: str) -> Column:
        return F.lower(F.trim(F.regexp_replace(name, r"[ \t\n\r]+", " ")))

    names = artists.select(F.col("artist_id").alias("set_id"), plain("artist_name").alias("name")).where("name <> ''")
    titles = bridge.select(F.col("track_artist_id").alias("set_id"), plain("track_name").alias("member")).where("member <> ''").distinct()
    most = "int(greatest(length(a_name), length(b_name)) div 5)"
    close = holder_pairs(titles.join(names, "set_id"), holders).where(f"abs(length(a_name) - length(b_name)) <= {most}")
    found = close.withColumn("distance", F.expr(f"levenshtein(a_name, b_name, {most})")).where("distance >= 0")
    return found.groupBy(F.col("a").alias("artist_a"), F.col("b").alias("artist_b")).agg(
        F.min("distance").alias("distance"), F.count("*").alias("shared_titles")
    )


def missing_members(members: DataFrame, top: int, holders: int = HOLDERS) -> DataFrame:
    """For each set, the ``top`` members that it lacks with the greatest score: ``set_id``, ``rank``, ``member``, ``score``.

    ``members`` has distinct ``(set_id, member)``.  Two sets are alike by 1000
    times their shared members over their union, rounded down.  A member's score
    for a set is the sum of the set's likeness to all holders of the member;
    equal scores are ranked by member.  Members without a score are left out.

    The scores are the product of two sparse tables: likeness of pairs, and
    members.  That product has far more rows than either, so it is never stored:
    a task takes a block of sets and a block of members, adds up their scores in
    full and hands on only the best of each set.  Ids are numbered in their
    order first, so that the blocks are narrow and ties need no text.
    """
    sets, names = _numbered(members, "set_id"), _numbered(members, "member")
    held = members.join(sets, "set_id").join(names, "member").select(F.col("set_id_no").alias("set_id"), F.col("member_no").alias("member")).checkpoint()
    sizes = held.groupBy("set_id").agg(F.count("*").alias("size"))
    pairs = (
        overlaps(held, holders)
        .join(sizes.withColumnsRenamed({"set_id": "a", "size": "size_a"}), "a")
        .join(sizes.withColumnsRenamed({"set_id": "b", "size": "size_b"}), "b")
        .select("a", "b", F.expr("1000 * shared div (size_a + size_b - shared)").alias("likeness"))
        .where("likeness > 0")
        .checkpoint()
    )
    both = pairs.select(F.col("a").alias("set_id"), F.col("b").alias("other"), "likeness").unionByName(
        pairs.select(F.col("b").alias("set_id"), F.col("a").alias("other"), "likeness")
    )
    set_blocks = both.count() // LIKES + 1
    member_blocks = held.count() // MEMBERS + 1

    def every(blocks: int, name: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias(name)

    left = both.select("*", F.pmod(F.xxhash64("set_id"), F.lit(set_blocks)).cast("int").alias("rows"), every(member_blocks, "columns"))
    right = held.select("*", F.pmod(F.xxhash64("member"), F.lit(member_blocks)).cast("int").alias("columns"), every(set_blocks, "rows"))
    best = left.groupBy("rows", "columns").cogroup(right.groupBy("rows", "columns")).applyInPandas(
        lambda likes, part: _best_of_block(likes, part, top), "set_id long, member long, score long"
    )
    rank = F.row_number().over(Window.partitionBy("set_id").orderBy(F.desc("score"), "member"))
    ranked = best.withColumn("rank", rank).where(F.col("rank") <= top).withColumnsRenamed({"set_id": "set_id_no", "member": "member_no"})
    return ranked.join(sets, "set_id_no").join(names, "member_no").select("set_id", "rank", "member", "score")


def _numbered(members: DataFrame, column: str) -> DataFrame:
    """The distinct values of ``column`` with a number each that sorts as they do; stored, so that the numbers stay."""
    return members.select(column).distinct().orderBy(column).withColumn(f"{column}_no", F.monotonically_increasing_id()).checkpoint()


def _best_of_block(likes: pd.DataFrame, held: pd.DataFrame, top: int) -> pd.DataFrame:
    """For each set of ``likes``, the ``top`` members among those ``held`` by the sets like it that it lacks itself."""
    held = held.sort_values("set_id")
    sets, first, size = np.unique(held["set_id"].to_numpy(), return_index=True, return_counts=True)
    names, member = np.unique(held["member"].to_numpy(), return_inverse=True)
    found = []
    for set_id, like in likes.groupby("set_id"):
        other = like["other"].to_numpy()
        at = np.searchsorted(sets, other)
        there = (at < len(sets)) & (sets[np.minimum(at, len(sets) - 1)] == other) if len(sets) else np.zeros(len(other), bool)
        if not there.any():
            continue
        at, n = at[there], size[at[there]]
        # the places in ``member`` of all that these sets hold, one set after another
        places = np.repeat(first[at] - np.cumsum(n) + n, n) + np.arange(n.sum())
        score = np.bincount(member[places], np.repeat(like["likeness"].to_numpy()[there], n), len(names))
        own = np.searchsorted(sets, set_id)
        if own < len(sets) and sets[own] == set_id:
            score[member[first[own] : first[own] + size[own]]] = 0
        scored = np.flatnonzero(score)
        if len(scored) > top:
            least = np.partition(score[scored], -top)[-top]
            scored = scored[score[scored] >= least]
        scored = scored[np.lexsort((scored, -score[scored]))][:top]
        found.append(pd.DataFrame({"set_id": set_id, "member": names[scored], "score": score[scored].astype("int64")}))
    return pd.concat(found) if found else pd.DataFrame({"set_id": [], "member": [], "score": []}, dtype="int64")
