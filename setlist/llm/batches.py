"""Python work on whole texts, in tasks and in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

ROWS_AT_ONCE = 256


def texts(batch: pa.RecordBatch, column: int = 0) -> Iterator[list[bytes | None]]:
    """The UTF-8 texts in a column, a few rows at a time."""
    for start in range(0, len(batch), ROWS_AT_ONCE):
        yield batch.column(column).slice(start, ROWS_AT_ONCE).cast(pa.binary()).to_pylist()


def from_texts(docs: DataFrame, row: Callable[[bytes | None], tuple], made: str, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every row, then those that ``row`` makes of its whole text.

    ``made`` declares the latter as ``name type, ...``; their names must not be in ``keep``.
    """
    fields = StructType.fromDDL(made)
    types = to_arrow_schema(fields)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for part in texts(batch):
                rows = [row(text) for text in part]
                kept = [c.slice(start, len(part)) for c in batch.columns[1:]]
                start += len(part)
                yield pa.RecordBatch.from_arrays(
                    [*kept, *(pa.array([r[i] for r in rows], f.type) for i, f in enumerate(types))], [*keep, *types.names]
                )

    chosen = docs.select(F.col("text").cast("string").alias("text"), *(F.col(f"`{c}`").alias(f"kept_{i}") for i, c in enumerate(keep)))
    kept_fields = [StructField(c, f.dataType) for c, f in zip(keep, chosen.schema.fields[1:], strict=True)]
    return chosen.mapInArrow(apply, StructType([*kept_fields, *fields.fields]))


def where_text(docs: DataFrame, fits: Callable[[bytes | None], bool]) -> DataFrame:
    """The rows of ``docs`` whose whole text ``fits``, with all their columns; no row is shuffled."""
    at = docs.columns.index("text")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for part in texts(batch, at):
                yield batch.slice(start, len(part)).filter(pa.array([fits(text) for text in part], pa.bool_()))
                start += len(part)

    return docs.mapInArrow(apply, docs.schema)
