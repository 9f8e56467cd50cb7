"""Groups of similar sets: candidates by shared keys, then links that are confirmed on the whole sets."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setlist.llm.meetings import CELL, dealt
from setlist.operators.components import component_labels

BLOCK_SHINGLES = 150_000  # shingles in a block; a task compares at most two blocks
BLOCK_SETS = 2_000  # sets in a block
LEADERS = 4  # sets of a large area that all others of it are compared with first

Compare = Callable[[list[np.ndarray], np.ndarray, int], np.ndarray]


def areas(keys: DataFrame) -> DataFrame:
    """``node``, ``area``: nodes that share a ``key``, directly or over others; the area is its smallest node.

    Nodes that share no key are left out.
    """
    hubs = keys.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last")
    linked = keys.join(hubs.select("key", "hub"), "key").where("node > hub")
    labels = component_labels(linked.select(F.col("node").alias("src"), F.col("hub").alias("dst")).distinct())
    return labels.select(F.col("v").alias("node"), F.col("label").alias("area"))


def _led(members: DataFrame, percent: int) -> DataFrame:
    """``node``, ``leader``: of large areas, the sets that are linked with one of the area's leaders."""
    luck = F.xxhash64("node")
    seats = members.groupBy("area", F.pmod(luck, F.lit(LEADERS)).alias("seat")).agg(F.min_by("node", luck).alias("leader"))
    sets = members.select(F.col("node").alias("leader"), F.col("n_shingles").alias("leader_size"), F.col("shingles").alias("leader_set"))
    shared = F.size(F.array_intersect("shingles", "leader_set"))
    near = (100 + percent) * shared >= percent * (F.col("n_shingles") + F.col("leader_size"))
    pairs = members.join(seats.select("area", "leader").join(sets, "leader"), "area")
    return pairs.where(near).groupBy("node").agg(F.min("leader").alias("leader"))


def spanning_links(places: DataFrame, percent: int, compare: Compare) -> DataFrame:
    """``src``, ``dst``: links that join the sets of an area exactly as all its pairs at or above ``percent`` would.

    ``places`` has ``node``, ``area``, ``n_shingles`` and ``shingles`` (without
    repeats; shingles that no other set of the area has may be missing).  A node
    may have several sets.
    ``compare`` takes such sets with their sizes and ``percent``, and returns for
    each the smallest index that it reaches.

    Sets of a large area first meet a few leaders.  Those linked with the same
    leader belong together, so their pairs need no look; all others still meet,
    block by block.  A large group of copies thus costs one comparison a set, and
    only an area of many different groups grows with the square of its blocks.
    """
    places = places.checkpoint()
    weights = F.greatest("n_shingles", F.lit(BLOCK_SHINGLES // BLOCK_SETS))
    large = places.groupBy("area").agg(F.sum(weights).alias("total")).where(F.col("total") > BLOCK_SHINGLES)
    led = _led(places.join(large.select("area"), "area", "left_semi"), percent).checkpoint()
    rows = places.groupBy("node", "area").agg(F.max(weights).alias("weight")).join(led.withColumnRenamed("leader", "part"), "node", "left")

    def confirm(cell: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, area in cell.groupby("area"):
            ids = area["node"].to_numpy()
            label = compare([np.asarray(s).view(np.uint64) for s in area["shingles"]], area["n_shingles"].to_numpy(), percent)
            moved = label != np.arange(len(ids))
            out.append(pd.DataFrame({"src": ids[moved], "dst": ids[label[moved]]}))
        return pd.concat(out)

    cells = dealt(rows, BLOCK_SHINGLES).select("node", "area", *CELL).join(places.drop("area"), "node")
    found = cells.groupBy(*CELL).applyInPandas(confirm, "src long, dst long")
    return found.unionByName(led.where("node <> leader").select(F.col("node").alias("src"), F.col("leader").alias("dst")))
