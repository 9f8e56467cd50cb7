"""The warehouse as Parquet folders on shared storage, written so a stopped job never leaves a table half written.

Dimensions are small relative to their history and are rewritten whole: each
write goes to a new ``v=NNNNNN`` folder, and readers take the newest folder
whose ``_SUCCESS`` marker exists.  A job stopped mid-write leaves an
unmarked folder that nobody reads; the next write simply uses a newer number.

Daily facts are stored by ``date``.  A load stages the merged rows of the
touched days in a separate folder first, then replaces only those date
partitions with dynamic partition overwrite.  A staged folder is removed once
copied; one that a stopped job left behind is copied again before the table is
next used, so no stored row is lost between two dates.

Replaced versions stay until ``remove_superseded`` is called, so that readers
can finish.  It removes what the same ``Warehouse`` object wrote and names the rest.

Progress markers (empty folders under ``_progress``) record which day and
table a multi-day run has finished, so a restarted run skips finished work.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setlist.operators import merge
from setlist.schemas import WAREHOUSE_TABLES, TableSpec
from setlist.sources.files import list_children, make_marker, path_exists, read_source, remove_own_dir


def run_concurrently(steps: Iterable[Callable[[], None]], threads: int = 8) -> None:
    """Run independent Spark jobs from several driver threads so their tasks share the executors.

    Each step is one or more complete jobs; a failure in any step is raised
    after the others finish.
    """
    steps = list(steps)
    if len(steps) <= 1:
        for step in steps:
            step()
        return
    with ThreadPoolExecutor(max_workers=min(threads, len(steps))) as pool:
        for future in [pool.submit(step) for step in steps]:
            future.result()


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: set[str] = set()  # folders that this object made

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # -- dimensions ---------------------------------------------------------

    def _versions(self, name: str) -> list[int]:
        out = []
        for child in list_children(self.spark, self.path(name)):
            if child.startswith("v=") and path_exists(self.spark, f"{self.path(name)}/{child}/_SUCCESS"):
                out.append(int(child[2:]))
        return sorted(out)

    def exists(self, spec: TableSpec) -> bool:
        if spec.partition_by:
            return self.done("complete", spec.name)  # date folders alone may be a copy that was stopped
        return bool(self._versions(spec.name))

    def read(self, spec: TableSpec) -> DataFrame:
        """The table's current rows, bound to its declared columns."""
        if spec.partition_by:
            df = self.spark.read.schema(spec.schema).parquet(self.path(spec.name))
        else:
            v = self._versions(spec.name)[-1]
            df = self.spark.read.schema(spec.schema).parquet(f"{self.path(spec.name)}/v={v:06d}")
        return df.select(*spec.columns)

    def replace(self, spec: TableSpec, df: DataFrame) -> None:
        """Write ``df`` as the table's new contents (dimensions: a new version; facts: every date)."""
        if spec.partition_by:
            self._replace_dates(spec, df)
            self.mark("complete", spec.name)
        else:
            versions = self._versions(spec.name)
            nxt = (versions[-1] + 1) if versions else 0
            taken = {c for c in list_children(self.spark, self.path(spec.name))}
            while f"v={nxt:06d}" in taken:
                nxt += 1
            self._write_new(df.select(*spec.columns), f"{self.path(spec.name)}/v={nxt:06d}")

    def _write_new(self, df: DataFrame, path: str) -> None:
        self._written.add(path)
        df.write.parquet(path, compression="zstd")

    def _replace_dates(self, spec: TableSpec, df: DataFrame) -> None:
        """Replace the dates that ``df`` holds, through a staged copy that outlives a stop."""
        name = uuid.uuid4().hex
        staged = f"{self.root}/_staging/{spec.name}/{name}"
        self._write_new(df.select(*spec.columns), staged)
        self._copy_staged(spec, name)
        remove_own_dir(self.spark, staged)

    def _copy_staged(self, spec: TableSpec, name: str) -> None:
        # an empty result leaves no data file, so the schema is always given on read
        staged = self.spark.read.schema(spec.schema).parquet(f"{self.root}/_staging/{spec.name}/{name}")
        staged.select(*spec.columns).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            *spec.partition_by
        ).parquet(self.path(spec.name), compression="zstd")
        self.mark("copied", spec.name, name)

    def finish_stopped_copies(self, spec: TableSpec) -> None:
        """Copy what a stopped job had staged in full for a fact table but not marked as copied."""
        staging = f"{self.root}/_staging/{spec.name}"
        for name in list_children(self.spark, staging):
            if path_exists(self.spark, f"{staging}/{name}/_SUCCESS") and not self.done("copied", spec.name, name):
                self._copy_staged(spec, name)

    def upsert(self, spec: TableSpec, incoming: DataFrame) -> None:
        """Merge ``incoming`` by key; facts rewrite only the dates they touch."""
        if spec.partition_by:
            self.finish_stopped_copies(spec)
            winners = f"{self.root}/_incoming/{spec.name}/{uuid.uuid4().hex}"
            self._write_new(merge.latest_by_key(incoming, spec), winners)
            stored = self.spark.read.schema(spec.schema).parquet(winners)
            self._replace_dates(spec, merge.touched_partitions(self.read(spec), stored, spec))
            remove_own_dir(self.spark, winners)
        else:
            self.replace(spec, merge.upsert(self.read(spec), incoming, spec))

    def replace_keys(self, spec: TableSpec, keys: DataFrame, rows: DataFrame) -> None:
        """Put ``rows`` in the place of all rows of ``keys``; of a fact only the dates of ``keys`` are rewritten.

        ``keys`` and ``rows``, which has no other keys, must be stored tables.
        """
        if not spec.partition_by:
            kept = self.read(spec).join(keys, list(spec.keys), "left_anti")
            self.replace(spec, kept.unionByName(rows.select(*spec.columns)))
            return
        self.finish_stopped_copies(spec)
        parts = list(spec.partition_by)
        touched = keys.select(*parts).distinct()
        there = self.read(spec).join(touched, parts, "left_semi").join(keys, list(spec.keys), "left_anti").select(*spec.columns)
        left = there.unionByName(rows.select(*spec.columns))
        emptied = touched.join(left, parts, "left_anti").collect()  # a few dates
        self._replace_dates(spec, left)
        for values in emptied:  # partition overwrite leaves a date without new rows as it was
            folder = "/".join(f"{c}={values[c]}" for c in parts)
            rows.select(*spec.columns).drop(*parts).where("false").write.mode("overwrite").parquet(f"{self.path(spec.name)}/{folder}")

    def bootstrap(self, source_root: str) -> None:
        """Copy the eight tables of ``source_root`` into this warehouse where they are missing.

        Every job starts here, so copies that a stopped job left unfinished are finished first.
        """
        for spec in WAREHOUSE_TABLES:
            if spec.partition_by:
                self.finish_stopped_copies(spec)
        missing = [spec for spec in WAREHOUSE_TABLES if not self.exists(spec)]
        run_concurrently(
            (lambda spec=spec: self.replace(spec, read_source(self.spark, source_root, spec))) for spec in missing
        )

    def tables(self) -> dict[str, DataFrame]:
        return {spec.name: self.read(spec) for spec in WAREHOUSE_TABLES}

    # -- storage ------------------------------------------------------------

    def superseded(self) -> list[str]:
        """Folders that no current table needs: replaced and unfinished versions, and staged rows already applied."""
        out = []
        for spec in WAREHOUSE_TABLES:
            if spec.partition_by:
                self.finish_stopped_copies(spec)
                for staging in (f"{self.root}/_staging/{spec.name}", f"{self.root}/_incoming/{spec.name}"):
                    out += [f"{staging}/{name}" for name in list_children(self.spark, staging)]
            elif versions := self._versions(spec.name):
                old = set(list_children(self.spark, self.path(spec.name))) - {f"v={versions[-1]:06d}"}
                out += [f"{self.path(spec.name)}/{name}" for name in sorted(old) if name.startswith("v=")]
        return out

    def remove_superseded(self) -> list[str]:
        """Remove the superseded folders that this object wrote; return those that other runs left behind.

        No load may be running, and no reader may still use an older version.
        """
        left = []
        for path in self.superseded():
            if path in self._written:
                remove_own_dir(self.spark, path)
            else:
                left.append(path)
        return left

    def stored_files(self, spec: TableSpec) -> DataFrame:
        """The rows in all of a table's data files, old versions and staged copies included."""
        folders = [self.path(spec.name), f"{self.root}/_staging/{spec.name}", f"{self.root}/_incoming/{spec.name}"]
        there = [f for f in folders if path_exists(self.spark, f)]
        return self.spark.read.schema(spec.schema).option("recursiveFileLookup", "true").parquet(*there)

    # -- progress -----------------------------------------------------------

    def done(self, *step: str) -> bool:
        return path_exists(self.spark, f"{self.root}/_progress/{'/'.join(step)}")

    def mark(self, *step: str) -> None:
        make_marker(self.spark, f"{self.root}/_progress/{'/'.join(step)}")


def row_counts(named: dict[str, DataFrame], label: str = "table_name") -> DataFrame:
    """One row per name with the frame's row count, as a union of global counts."""
    parts = [
        df.agg(F.count("*").cast("long").alias("rows")).select(F.lit(name).alias(label), "rows")
        for name, df in named.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
