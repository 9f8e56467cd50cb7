"""What differs between two builds of a model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUILD_TIME = "table_created_at"


def build_changes(before: DataFrame, after: DataFrame, model: str, keys: list[str]) -> DataFrame:
    """One row per row that ``after`` adds, lacks or holds with other values.

    Rows pair up by ``keys``, in which nulls are equal.  Returns ``model_name``,
    ``key_values`` (as text, in the order of ``keys``), ``change`` (``added``,
    ``removed`` or ``changed``) and ``changed_columns``, ascending; it is empty
    unless rows differ.  The build time does not count.  Of several rows with
    the same key, the greatest by its other columns stands for all.

    Both builds go through one aggregate by key, so no null-safe join is needed
    and a key held by many rows shrinks before the shuffle.
    """
    values = sorted(c for c in before.columns if c not in (*keys, BUILD_TIME))
    row = F.struct(F.lit(True).alias("_there"), *values)
    sides = [df.select(*keys, row.alias("_row"), F.lit(new).alias("_new")) for df, new in ((before, False), (after, True))]
    paired = sides[0].unionByName(sides[1]).groupBy(*keys).agg(
        F.max(F.when(~F.col("_new"), F.col("_row"))).alias("_old_row"), F.max(F.when(F.col("_new"), F.col("_row"))).alias("_new_row")
    )
    differs = [F.when(~F.col("_old_row")[c].eqNullSafe(F.col("_new_row")[c]), F.lit(c)) for c in values]
    both = F.col("_old_row").isNotNull() & F.col("_new_row").isNotNull()
    listed = F.when(both, F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>"))
    change = F.when(F.col("_old_row").isNull(), "added").when(F.col("_new_row").isNull(), "removed").otherwise("changed")
    return paired.select(
        F.lit(model).alias("model_name"),
        F.array(*(F.col(k).cast("string") for k in keys)).alias("key_values"),
        change.alias("change"),
        listed.alias("changed_columns"),
    ).where((F.col("change") != "changed") | (F.size("changed_columns") > 0))
