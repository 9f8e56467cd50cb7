"""Reading and writing the project's data: landed tables, JSON snapshots, CSV extracts, tables.

Every reader takes a declared schema, so types never depend on what a sample of
the data looks like.  Writers that replace "a day" use dynamic partition
overwrite on ``ds`` so that a re-run replaces exactly that day and leaves the
other days alone.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from setlist.schemas import ARTIST_BATCH, GENRE_SEED, PLAYLIST_PAGE, TableSpec

# CSV dialect of the daily extracts.  Spark's defaults would trim spaces on
# write, break on embedded newlines and read an empty quoted field as null, so
# every option that affects a round trip is spelled out.  An empty string is
# written as "" and a null as \N (the usual bulk-load null marker), because a
# reader cannot tell a quoted empty field from an unquoted one.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
    "encoding": "UTF-8",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}
CSV_WRITE_OPTIONS = {**CSV_OPTIONS, "emptyValue": '""'}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "emptyValue": ""}


def table_path(root: str, name: str) -> str:
    """Location of a Parquet table named ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan one Parquet table in full; column pruning and filters reach the scan through Catalyst."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_playlist_pages(spark: SparkSession, root: str) -> DataFrame:
    """Landed playlist pages with their declared schema."""
    return read_table(spark, root, "playlist_pages", PLAYLIST_PAGE)


def read_artist_batches(spark: SparkSession, root: str) -> DataFrame:
    """Landed artist lookup responses with their declared schema."""
    return read_table(spark, root, "artist_batches", ARTIST_BATCH)


def read_source(spark: SparkSession, root: str, spec: TableSpec) -> DataFrame:
    """One of the eight warehouse tables as stored, read with its declared schema."""
    return read_table(spark, root, spec.name, spec.schema).select(*spec.columns)


def read_seed(spark: SparkSession, path: str) -> DataFrame:
    """The genre-to-category seed, from Parquet or from a headed CSV file."""
    if path.endswith(".csv"):
        return (
            spark.read.schema(GENRE_SEED)
            .options(**{k: v for k, v in CSV_OPTIONS.items() if k in ("header", "quote", "escape", "multiLine")})
            .csv(path)
        )
    return spark.read.schema(GENRE_SEED).parquet(path)


# ---------------------------------------------------------------------------
# Scratch space on shared storage


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job state (``spark.checkpoint.dir``)."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for job state")
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/setlist/{job}-{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def make_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker folder (used to record finished steps)."""
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling run has just made itself."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def write_days(
    df: DataFrame, path: str, file_format: str, options: dict[str, str], days: Iterable[str] = (), compression: str | None = None
) -> None:
    """Replace the ``ds=…`` folders of ``path`` that ``df`` has rows for, and those of ``days`` in any case.

    Partition overwrite leaves a day without new rows as it was, so such a day
    is then overwritten with an empty file (for CSV, its header), which is never
    compressed.
    """
    spark, days = df.sparkSession, list(days)
    before = {day: list_children(spark, f"{path}/ds={day}") for day in days}
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**options)
    if compression:
        writer = writer.option("compression", compression)
    writer.partitionBy("ds").format(file_format).save(path)
    for day in days:
        if list_children(spark, f"{path}/ds={day}") == before[day]:  # file names differ from write to write
            df.where("false").drop("ds").write.mode("overwrite").options(**options).format(file_format).save(f"{path}/ds={day}")


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


# ---------------------------------------------------------------------------
# JSON snapshots


def write_snapshots(df: DataFrame, root: str, kind: str, days: Iterable[str] = ()) -> None:
    """Land documents of ``kind`` as gzipped JSON under ``root/kind/ds=…``; a re-run replaces only its ``days``."""
    options = {
        "encoding": "UTF-8",
        "ignoreNullFields": "false",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    }
    write_days(df, f"{root.rstrip('/')}/{kind}", "json", options, days, "gzip")


def read_snapshots(
    spark: SparkSession, root: str, kind: str, schema: T.StructType, ds: str | None = None
) -> DataFrame:
    """Read landed JSON documents of ``kind`` with a declared schema, optionally one day only.

    ``ds`` is a partition column, so a day filter prunes folders instead of scanning them.
    """
    full = T.StructType([f for f in schema.fields if f.name != "ds"] + [T.StructField("ds", T.DateType())])
    df = (
        spark.read.schema(full)
        .option("encoding", "UTF-8")
        .option("mode", "FAILFAST")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .json(f"{root.rstrip('/')}/{kind}")
    )
    if ds is not None:
        df = df.where(F.col("ds") == F.lit(ds).cast("date"))
    return df


# ---------------------------------------------------------------------------
# CSV extracts


def write_extract(df: DataFrame, root: str, table: str, days: Iterable[str] = ()) -> None:
    """Write one table's daily extracts as headed, gzipped CSV under ``root/table/ds=…``.

    ``df`` holds the table's columns and ``ds``.  Lines keep the order of ``df``
    within each output file, so a caller that range-partitions and sorts by
    ``ds`` and a ranking makes later lines of a day rank higher.  A re-run
    replaces only its ``days``; one without rows gets a file with the header alone.
    Plain text would take several times the space of the landed tables.  It would
    not be read in smaller pieces either, because quoted texts may hold line breaks.
    """
    write_days(df, f"{root.rstrip('/')}/{table}", "csv", CSV_WRITE_OPTIONS, days, "gzip")


def read_extract(spark: SparkSession, root: str, spec: TableSpec, ds: str | None = None) -> DataFrame:
    """Read a table's extracts as text columns, with ``ds``, the file and the line order.

    Columns stay strings here; binding them to types is the loader's job, so that
    an unfit value becomes a reject rather than a silent null.  With ``multiLine``
    a file is read by one task in order, so ``monotonically_increasing_id`` orders
    lines within a file.
    """
    text_schema = T.StructType([T.StructField(c, T.StringType()) for c in spec.columns] + [
        T.StructField("ds", T.DateType())
    ])
    path = f"{root.rstrip('/')}/{spec.name}"
    df = (
        spark.read.schema(text_schema)
        .options(**CSV_READ_OPTIONS)
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .csv(path)
        .withColumn("_file", F.col("_metadata.file_path"))
        .withColumn("_line", F.monotonically_increasing_id())
    )
    if ds is not None:
        df = df.where(F.col("ds") == F.lit(ds).cast("date"))
    return df


# ---------------------------------------------------------------------------
# Tables and views


def materialize_table(df: DataFrame, path: str) -> DataFrame:
    """Rebuild a model in full as Parquet at ``path`` and return a scan of it."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a query under ``name`` without storing it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def upsert_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    keys: list[str],
    properties: dict[str, str] | None = None,
    merge_sql: str | None = None,
) -> None:
    """Deliver rows to a relational table, inserting or replacing by key.

    Rows are first reduced to one per key (the caller passes merged rows), then
    bulk-written by the executors to a staging table in parallel, and finally one
    set-based statement replaces matching keys in the target.  ``merge_sql`` may
    override that statement for databases with ``MERGE`` or ``ON CONFLICT``.
    """
    props = dict(properties or {})
    staging = f"{table}_staging"
    (
        df.dropDuplicates(keys)
        .write.mode("overwrite")
        .option("batchsize", props.pop("batchsize", "1000"))
        .jdbc(url, staging, properties=props)
    )
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    conn = jvm.java.sql.DriverManager.getConnection(url, *( [props.get("user"), props.get("password")] if "user" in props else []))
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        cols = ", ".join(df.columns)
        if merge_sql is None:
            cond = " AND ".join(f"{table}.{k} = s.{k}" for k in keys)
            stmt.executeUpdate(f"DELETE FROM {table} WHERE EXISTS (SELECT 1 FROM {staging} s WHERE {cond})")
            stmt.executeUpdate(f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging}")
        else:
            stmt.executeUpdate(merge_sql)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
