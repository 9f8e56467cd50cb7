"""Bring every two rows of a group together in some task, however large the group is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL = ["pack", "a_part", "a_block", "b_part", "b_block"]


def dealt(rows: DataFrame, limit: int) -> DataFrame:
    """``rows`` with the columns CELL, the key of a cell, and ``side``; a row occurs once for each of its cells.

    ``rows`` has ``area`` (a long, not null), ``part`` (a long), ``weight`` and
    further columns.  Any two rows of an area meet in exactly one cell in which
    their ``side`` is different or both are null, except that rows of one area
    with the same non-null ``part`` need not meet: they are known to belong
    together.  A cell holds rows of about twice ``limit`` in weight at most,
    besides the weight of a single row.

    Areas below ``limit`` share cells.  A larger one is cut into blocks, and
    each pair of its blocks is a cell; the pairs are made from a list of
    blocks, not of rows.
    """
    parts = rows.groupBy("area", "part").agg(F.sum("weight").alias("weight"))
    areas = parts.groupBy("area").agg(F.sum("weight").alias("total"), F.max(F.col("part").isNotNull()).alias("known"))
    small = (F.col("total") <= limit) & ~F.col("known")
    packs = F.ceil(F.coalesce(F.sum(F.when(small, F.col("total"))), F.lit(0)) / limit).cast("long")
    packs = areas.agg(packs).first()[0] + 1
    sharing = rows.join(areas.where(small).select("area"), "area").select(
        *rows.columns,
        F.pmod(F.xxhash64("area"), F.lit(packs)).alias("pack"),
        *(F.lit(0).cast("long").alias(c) for c in CELL[1:]),
        F.lit(None).cast("int").alias("side"),
    )

    def keyed(table: DataFrame) -> DataFrame:
        """``known`` and ``place`` stand for ``part``, as null keys do not join."""
        return table.select("*", F.col("part").isNotNull().alias("known"), F.coalesce("part", F.lit(-1)).alias("place"))

    count = F.greatest(F.lit(1), F.ceil(F.col("weight") / limit)).cast("long")
    large = keyed(parts.join(areas.where(~small).select("area"), "area")).select("area", "known", "place", count.alias("blocks"))
    listed = large.select("area", "known", "place", F.explode(F.expr("sequence(0L, blocks - 1)")).alias("block"))
    a, b = (listed.select("area", *(F.col(c).alias(f"{s}_{c}") for c in ("known", "place", "block"))) for s in "ab")
    same = "(a_known, a_place, a_block) = (b_known, b_place, b_block)"
    pairs = a.join(b, "area").where(
        "(a_known, a_place, a_block) <= (b_known, b_place, b_block) and not (a_known and b_known and a_place = b_place)"
    )
    cell = ["area pack", *(c for s in "ab" for c in (f"if({s}_known, {s}_place, null) {s}_part", f"{s}_block"))]
    first = pairs.selectExpr("area", "a_known known", "a_place place", "a_block block", *cell, f"if({same}, null, 0) side")
    second = pairs.where(f"not ({same})").selectExpr("area", "b_known known", "b_place place", "b_block block", *cell, "1 side")
    placed = (
        keyed(rows)
        .join(large, ["area", "known", "place"])
        .withColumn("block", F.pmod(F.xxhash64(*rows.columns), F.col("blocks")))
        .join(first.unionByName(second), ["area", "known", "place", "block"])
    )
    return sharing.unionByName(placed.select(*rows.columns, *CELL, "side"))
