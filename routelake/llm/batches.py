"""Helpers for functions that Spark runs over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from routelake.operators.relational import checked_broadcast, top_n_per_group

# Rows turned into Python objects at a time, so that a batch of long texts isn't held twice.
ROWS_AT_ONCE = 256


def pieces(batches: Iterable[pa.RecordBatch], rows: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of at most ``rows`` rows (no copy)."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def hashed_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """At most ``size`` rows of each ``key``, those whose hashed doc_id comes first.

    Rows are counted for each key first, so that only about four times the wanted
    number pass on to be ordered, however many rows a key has.
    """
    place = F.xxhash64("doc_id")
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    early = (place / 2.0 ** 64 + 0.5) * F.col("_rows") <= 4 * size + 100
    return top_n_per_group(rows.join(checked_broadcast(counts, 100_000), key).where(early), [key], [place, F.col("doc_id")], size).select(*rows.columns)


def pieces_by_bytes(batches: Iterable[pa.RecordBatch], column: str, rows: int, size: int) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of at most ``rows`` rows and about ``size`` bytes of ``column``, a single row at least."""
    for batch in batches:
        ends, start = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False), dtype=np.int64), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = min(start + rows, max(start + 1, int(np.searchsorted(ends, before + size, "right"))))
            yield batch.slice(start, stop - start)
            start = stop


def as_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a string column; null gives an empty text."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def as_text(column: pa.Array) -> list[str]:
    """Strings of a column; null gives an empty text."""
    return [text or "" for text in column.to_pylist()]


def map_rows(df: DataFrame, change: Callable[[pa.RecordBatch], pa.RecordBatch]) -> DataFrame:
    """``df`` with every slice of rows put through ``change``, which keeps the columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(change, pieces(batches))

    return df.mapInArrow(run, df.schema)
