"""Take one landed day back out of the warehouse, and bring back what its load had overwritten.

The warehouse keeps only the latest row of each key, so the overwritten rows are
derived again: from the tables as they stood before any landed day, and from the
responses of the other landed days, which all stay where they are.  Only keys
that the day itself loaded can change, so all comparing is done on those.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setlist.operators import merge
from setlist.plans.jobs import landed_days, load_landed_days
from setlist.plans.landing import Landed
from setlist.schemas import WAREHOUSE_TABLES
from setlist.sources.files import materialize_table, new_run_dir, read_source, remove_own_dir
from setlist.sources.warehouse import Warehouse, row_counts, run_concurrently


def roll_back_day(wh: Warehouse, root: str, ds: str | None, documents: Landed | None = None) -> DataFrame:
    """Undo the load of day ``ds`` in ``wh``, which holds the landed days of ``root``.

    Returns a row per table: ``removed`` (keys that are gone), ``changed`` (keys
    that stay with other values) and ``rows`` (the table's size afterwards).

    All replacement rows are stored before the first table is touched, and each
    table then moves to its new state in one step.  After a stop, run it again:
    tables that are done do not change any more.  The day still counts as loaded,
    so a later backfill of this warehouse does not bring it back.
    ``documents`` may give the landed days with their documents already stored.
    """
    spark = wh.spark
    work = new_run_dir(spark, "rollback")
    landed = documents or Landed(spark, root)
    if documents is None:
        landed.store(f"{work}/documents")
    day, keys, restored = F.lit(ds).cast("date"), {}, {}
    for spec in WAREHOUSE_TABLES:
        rows = landed.flat[spec.name]
        of_day = F.col("ds" if "ds" in rows.columns else "date").eqNullSafe(day)
        names = list(spec.keys)
        keys[spec.name] = rows.where(of_day).select(*names).dropna().distinct()
        before, others = read_source(spark, root, spec), rows.where(~of_day)
        if spec.partition_by:  # a daily fact's keys hold the day, so no other date is looked at
            before, others = before.where(F.col("date") == day), others.where(F.col("date") == day)
        # the rows of a key shrink to one before they meet the day's keys
        restored[spec.name] = merge.upsert(before, others, spec).join(keys[spec.name], names, "left_semi")

    def store(name: str) -> None:
        keys[name] = materialize_table(keys[name], f"{work}/keys/{name}")
        restored[name] = materialize_table(restored[name], f"{work}/restored/{name}")

    run_concurrently((lambda name=name: store(name)) for name in keys)
    changes = [
        merge.key_changes(wh.read(s).join(keys[s.name], list(s.keys), "left_semi"), restored[s.name], s) for s in WAREHOUSE_TABLES
    ]
    report = materialize_table(reduce(DataFrame.unionByName, changes), f"{work}/report")
    run_concurrently((lambda s=s: wh.replace_keys(s, keys[s.name], restored[s.name])) for s in WAREHOUSE_TABLES)
    for part in ("documents", "keys", "restored"):
        remove_own_dir(spark, f"{work}/{part}")
    return report.join(row_counts(wh.tables()), "table_name")


def roll_back_landed_day(spark: SparkSession, root: str, ds: str | None = None) -> DataFrame:
    """Load every landed day into a new warehouse, then take ``ds`` (by default the earliest) back out and report what that changes."""
    wh = Warehouse(spark, f"{new_run_dir(spark, 'rolled-back')}/warehouse")
    documents = Landed(spark, root)
    documents.store(work := new_run_dir(spark, "documents"))
    load_landed_days(wh, root, documents=documents)
    report = roll_back_day(wh, root, ds or next(iter(landed_days(spark, root)), None), documents)
    remove_own_dir(spark, work)
    return report
