"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour above a node to the smallest node around it."""
    around = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    hubs = around.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("hub"))
    return (
        around.where(F.col("v") > F.col("u")).join(hubs, "u").select(F.col("v").alias("u"), F.col("hub").alias("v")).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them (edges point from u down to v)."""
    hubs = edges.groupBy("u").agg(F.min("v").alias("hub"))
    moved = edges.join(hubs, "u").where(F.col("v") != F.col("hub")).select(F.col("v").alias("u"), F.col("hub").alias("v"))
    return moved.unionByName(hubs.select("u", F.col("hub").alias("v"))).distinct()


def component_labels(edges: DataFrame) -> DataFrame:
    """``(v, label)`` for every node of ``edges`` (columns ``src``, ``dst``): the smallest node it can reach.

    Alternates large-star and small-star steps, which keep the components and
    shrink each one to a star around its smallest node in about log(n) rounds,
    however long its chains are.  The loop ends only when a round changes no
    edge.  Minima combine before their shuffle, so a node with very many
    neighbours does not gather them in one task.  Each round is checkpointed
    to the shared checkpoint folder; the driver sees one count and one hash
    per round.  Edges with a null end and loops are ignored, so a node that
    has nothing else gets no row.
    """
    current = (
        edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
        .distinct()
        .checkpoint()
    )
    seen = None
    while True:
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        current = _small_star(_large_star(current)).checkpoint()
    leaves = current.select(F.col("u").alias("v"), F.col("v").alias("label"))
    return leaves.unionByName(current.select(F.col("v"), F.col("v").alias("label")).distinct())
