"""Keyed loads: binding rows to a table's types and merging them into the warehouse.

The warehouse keeps the current state of each natural key.  A load inserts new
keys, replaces every column of existing keys with the latest incoming row and
deletes nothing.  "Latest" is decided by the table's ``order_by`` columns
(day, landing time, playlist, position), never by arrival order, so a replay
gives the same table and the result does not depend on partitioning.

Scale: the winner of each key comes from ``max_by`` in a hash aggregate, which
combines map-side before the shuffle, so a key repeated across many documents
(the compilation artist) shrinks to one row per map task before it moves.
The merge ranks the incoming rows beside the stored ones and keeps, per key, the
new row where there is one, so the incoming rows are derived and moved once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from setlist.schemas import DIMENSIONS, TableSpec


def all_not_null(cols: list[str]):
    """True when none of ``cols`` is null."""
    cond = F.col(cols[0]).isNotNull()
    for c in cols[1:]:
        cond = cond & F.col(c).isNotNull()
    return cond


def latest_by_key(incoming: DataFrame, spec: TableSpec, order_by: tuple[str, ...] | None = None) -> DataFrame:
    """One row per key of ``spec``: the incoming row with the greatest ``order_by``; null keys dropped."""
    order = list(order_by or spec.order_by)
    keys = list(spec.keys)
    valued = [c for c in spec.value_columns]
    present = incoming.where(all_not_null(keys))
    won = present.groupBy(*keys).agg(
        F.max_by(F.struct(*valued), F.struct(*order)).alias("_w")
    )
    return won.select(*keys, *[F.col("_w")[c].alias(c) for c in valued]).select(*spec.columns)


def upsert(target: DataFrame, incoming: DataFrame, spec: TableSpec, order_by: tuple[str, ...] | None = None) -> DataFrame:
    """The table after merging ``incoming`` into ``target`` by key; nothing is deleted.

    Stored and incoming rows meet in one aggregate, so each moves once.
    """
    keys, row = list(spec.keys), F.struct(*spec.value_columns)
    ranked = incoming.where(all_not_null(keys)).select(
        *keys, row.alias("_new"), F.struct(*(order_by or spec.order_by)).alias("_rank")
    )
    both = target.select(*keys, row.alias("_old")).unionByName(ranked, allowMissingColumns=True)
    merged = both.groupBy(*keys).agg(F.max_by("_new", "_rank").alias("_new"), F.collect_list("_old").alias("_old"))
    rows = F.when(F.col("_new").isNotNull(), F.array("_new")).otherwise(F.col("_old"))
    return merged.select(*keys, F.explode(rows).alias("_row")).select(*keys, "_row.*").select(*spec.columns)


def touched_partitions(target: DataFrame, winners: DataFrame, spec: TableSpec) -> DataFrame:
    """The merged rows of only the ``partition_by`` values that ``winners`` touches.

    Writing these with dynamic partition overwrite rewrites just the touched days
    of a daily fact and leaves the rest of its history in place.  ``winners`` (see
    :func:`latest_by_key`) is read several times, so it should be a stored table.
    Its days are few and looked up first: the history of other days is then never
    read, and winners of days that the table does not hold yet are not compared.
    """
    (day,), keys = spec.partition_by, list(spec.keys)
    days = [r[day] for r in winners.select(day).distinct().collect()]
    stored = target.where(F.col(day).isin(days)).select(*spec.columns)
    held = [r[day] for r in stored.select(day).distinct().collect()]
    if not held:
        return winners
    again = winners.where(F.col(day).isin(held)).select(*keys)
    return stored.join(again, keys, "left_anti").select(*spec.columns).unionByName(winners)


def conform(df: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Bind text columns to the table's types; split off rows that do not fit.

    A row is rejected when a key column is null or when a non-null value does
    not convert to its column's type (``try_cast`` gives null), for example a
    fractional popularity.  Returns ``(accepted, rejected)``; ``rejected`` keeps
    the original text and a ``reject_reason``.
    """
    checks = []
    typed = []
    for f in spec.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            typed.append(c.alias(f.name))
            continue
        if isinstance(f.dataType, T.IntegerType):
            bound = F.when(c.rlike(r"^\s*[+-]?\d+\s*$"), c.try_cast("int"))
        else:
            bound = c.try_cast(f.dataType)
        typed.append(bound.alias(f.name))
        checks.append(F.when(c.isNotNull() & bound.isNull(), F.lit(f"unfit {f.name}")))
    for k in spec.keys:
        checks.insert(0, F.when(F.col(k).isNull(), F.lit(f"null {k}")))
    reason = F.coalesce(*checks) if checks else F.lit(None).cast("string")
    other = [c for c in df.columns if c not in spec.columns]
    marked = df.withColumn("reject_reason", reason)
    accepted = marked.where(F.col("reject_reason").isNull()).select(*typed, *other)
    rejected = marked.where(F.col("reject_reason").isNotNull())
    return accepted, rejected


# Columns that hold JSON text, which is compared by value: spacing and key order do not count.
JSON_TYPES = {
    "track_additional_artists": "map<string, struct<track_artist_id: string, track_artist_name: string>>",
    "artist_genres": "map<string, string>",
}


def comparable(name: str, column: str) -> Column:
    """The values of ``column`` as they are compared for the table column ``name``."""
    if name not in JSON_TYPES:
        return F.col(column)
    parsed = F.array_sort(F.map_entries(F.from_json(column, JSON_TYPES[name])))
    return F.struct(parsed.alias("value"), F.when(parsed.isNull(), F.col(column)).alias("unparsed"))


def change_audit(target: DataFrame, incoming: DataFrame, spec: TableSpec) -> DataFrame:
    """Classify each key touched by ``incoming`` as insert, update or unchanged.

    Columns other than ``last_updated_at`` are compared null-safely, JSON by its values; an update
    lists the differing columns in ascending order.
    """
    keys = list(spec.keys)
    winners = latest_by_key(incoming, spec)
    compared = [c for c in spec.value_columns if c != "last_updated_at"]
    t = target.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in compared], F.lit(True).alias("_known"))
    j = winners.join(t, keys, "left")
    diffs = F.array_sort(
        F.filter(
            F.array(*[F.when(~comparable(c, c).eqNullSafe(comparable(c, f"_t_{c}")), F.lit(c)) for c in compared]),
            lambda x: x.isNotNull(),
        )
    ) if compared else F.array().cast("array<string>")
    key_text = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
    return j.select(
        F.lit(spec.name).alias("table_name"),
        key_text.alias("key_text"),
        F.when(F.col("_known").isNull(), F.lit("insert"))
        .when(F.size(diffs) == 0, F.lit("unchanged"))
        .otherwise(F.lit("update"))
        .alias("change"),
        F.when(F.col("_known").isNull() | (F.size(diffs) == 0), F.array().cast("array<string>"))
        .otherwise(diffs)
        .alias("changed_columns"),
    )


def key_changes(before: DataFrame, after: DataFrame, spec: TableSpec) -> DataFrame:
    """One row: ``table_name``, and how many keys of ``before`` are ``removed`` or ``changed`` in ``after``.

    All columns are compared null-safely, JSON by its values.  A key with several
    rows is unchanged if ``after`` holds the same rows as often.
    """
    keys, values = list(spec.keys), [comparable(c, c).alias(c) for c in spec.value_columns]
    both = before.select(*keys, *values, F.lit(1).alias("_n")).unionByName(after.select(*keys, *values, F.lit(-1).alias("_n")))
    rows = both.groupBy(*keys, *spec.value_columns).agg(
        F.sum("_n").alias("_net"), F.max("_n").alias("_before"), F.min("_n").alias("_after")
    )
    per_key = rows.groupBy(*keys).agg(
        (F.max("_before") > 0).alias("_was"), (F.min("_after") < 0).alias("_is"), F.max(F.col("_net") != 0).alias("_differs")
    )
    return per_key.agg(
        F.count_if(F.col("_was") & ~F.col("_is")).alias("removed"),
        F.count_if(F.col("_was") & F.col("_is") & F.col("_differs")).alias("changed"),
    ).select(F.lit(spec.name).alias("table_name"), "removed", "changed")


def dimension_change_audit(targets: dict[str, DataFrame], incoming: dict[str, DataFrame]) -> DataFrame:
    """``change_audit`` over the five dimensions, in one result."""
    out = None
    for spec in DIMENSIONS:
        part = change_audit(targets[spec.name], incoming[spec.name], spec)
        out = part if out is None else out.unionByName(part)
    return out
