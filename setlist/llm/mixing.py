"""Mix sources by temperature: flatten their token shares, then realise the weights as budgeted passes over shuffled blocks.

Everything is built-in column functions, so it runs inside the JVM.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MOST_PASSES = 2.0  # times that the smallest source may be read while the largest is read once
BLOCK_TOKENS = 1_000_000
HALVINGS = 5  # bisection steps that one pass over the sources takes


def _exponent(sources: DataFrame, most_passes: float, evenness: float | None) -> float:
    """The exponent from 0 to 1 where the mix just keeps to its target, by bisection.

    ``sources`` has one row per source with its ``share`` of all tokens.  One
    aggregate looks at all exponents that the next HALVINGS steps could ask for.
    """
    low, high = 0.0, 1.0
    for _ in range(20 // HALVINGS):
        grid = [low + (high - low) * k / 2**HALVINGS for k in range(2**HALVINGS + 1)]
        sums = [F.sum(F.pow("share", F.lit(a))) for a in grid] + [F.sum(F.pow("share", F.lit(a)) * F.log("share")) for a in grid]
        row = sources.agg(F.min("share"), F.max("share"), F.count("*"), *sums).first()
        least, largest, count, totals, logs = row[0], row[1], row[2], row[3 : 3 + len(grid)], row[3 + len(grid) :]

        def fits(k: int) -> bool:
            """Whether exponent k of the grid is as flat as asked (evenness) or no flatter than allowed (passes)."""
            if evenness is None:
                return (least / largest) ** (grid[k] - 1) <= most_passes
            return log(totals[k]) - grid[k] * logs[k] / totals[k] >= evenness * log(count)

        first, last = 0, 2**HALVINGS
        wanted = evenness is None  # a larger exponent repeats less, a smaller one is more even
        for _ in range(HALVINGS):
            middle = (first + last) // 2
            first, last = (first, middle) if fits(middle) == wanted else (middle, last)
        low, high = grid[first], grid[last]
    return high if evenness is None else low


def mix_sources(
    docs: DataFrame, most_passes: float = MOST_PASSES, evenness: float | None = None, tokens: int | None = None
) -> DataFrame:
    """The training order of a mix: ``doc_id``, ``source``, ``tokens``, ``pass`` and ``position``.

    A source with share ``s`` of all tokens gets weight ``s ** a``, normalised.
    The exponent ``a`` is the smallest one at which the smallest source is read
    at most ``most_passes`` times as often as the largest or, with ``evenness``
    (0 to 1, the mix's entropy over the largest possible), the largest one that
    is as even as that.  ``tokens`` is the budget; by default it is just enough
    to read every source at least once.

    Each source deals its documents into blocks.  Every pass shuffles the
    blocks anew, and the pass in which the source's budget ends stops within a
    block, at the document that fills it.  Rows sorted by ``position`` (0 to 1)
    have the sources in their weights all along; ``pass`` counts from 0.

    Tokens are runs without white space.  Texts without one have nothing to
    train on and are left out, as are rows without ``doc_id``.  A null
    ``source`` is a source of its own.  Equal ids count as separate rows.
    """
    counted = docs.select("doc_id", "source", F.regexp_count("text", F.lit(r"\S+")).cast("long").alias("tokens"))
    measured = counted.where("tokens > 0 and doc_id is not null").checkpoint()
    sizes = measured.groupBy("source").agg(F.sum("tokens").alias("held")).checkpoint()
    total = sizes.agg(F.sum("held")).first()[0]
    shares = sizes.withColumn("share", F.col("held") / F.lit(total or 1))
    exponent = _exponent(shares, most_passes, evenness) if total else 1.0
    flat = F.pow("share", F.lit(exponent))
    scale, once = shares.agg(F.sum(flat), F.max(F.col("share") / flat)).first()
    budget = F.lit(tokens) * flat / F.lit(scale) if tokens is not None else flat * F.lit((once or 0.0) * (total or 0))
    plan = shares.select("source", "held", F.greatest(F.lit(1), F.round(budget)).cast("long").alias("budget"))

    def by_source(left: DataFrame, right: DataFrame, *more: str) -> DataFrame:
        named = right.withColumnRenamed("source", "_source")
        for c in more:
            named = named.withColumnRenamed(c, f"_{c}")
        same = F.col("source").eqNullSafe(F.col("_source"))
        for c in more:
            same &= F.col(c) == F.col(f"_{c}")
        return left.join(named, same).drop("_source", *(f"_{c}" for c in more))

    block = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("held") / BLOCK_TOKENS).cast("long"))
    dealt = by_source(measured, plan).select("doc_id", "source", "tokens", block.alias("block"))
    blocks = by_source(dealt.groupBy("source", "block").agg(F.sum("tokens").alias("size")), plan)
    passes = blocks.withColumn("pass", F.explode(F.expr("sequence(0L, (budget - 1) div held)")))
    shuffled = Window.partitionBy("source", "pass").orderBy(F.xxhash64("pass", "block"), "block")
    placed = passes.withColumn("start", F.col("pass") * F.col("held") + F.sum("size").over(shuffled) - F.col("size"))
    rows = by_source(dealt, placed.where("start < budget"), "block")

    luck = F.xxhash64("doc_id", "pass")
    within = F.shiftrightunsigned(luck, 11) / F.lit(float(2**53))

    def place(row: DataFrame) -> DataFrame:
        position: Column = F.least(F.lit(1.0), (F.col("start") + within * F.least("size", F.col("budget") - F.col("start"))) / F.col("budget"))
        return row.select("doc_id", "source", "tokens", "pass", position.alias("position"))

    before = F.sum("tokens").over(Window.partitionBy("source", "block", "pass").orderBy(within, "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    ends = rows.where("start + size > budget").withColumn("before", before - F.col("tokens")).where("start + before < budget")
    return place(rows.where("start + size <= budget")).unionByName(place(ends))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Training order of ``documents``, with small sources read up to MOST_PASSES times."""
    return mix_sources(spark.read.parquet(f"{root}/documents.parquet"))
